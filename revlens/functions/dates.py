"""Reading dates that are stored as text.

Exports write dates as strings and not always well: empty text, year-only
values, '/' separators and impossible days such as 2016-02-30 all occur.
These expressions never raise; unreadable text gives NULL or False.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts: the loose reading of sign-up dates, and the strict layouts each
# text column is expected to follow. \z is the very end; $ would also match
# before a final line break.
LOOSE_DATE = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?\z"
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
DATE_OPTIONAL_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _calendar_ok(year: Column, month: Column, day: Column) -> Column:
    return (
        month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
    )


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def year_of_date(c) -> Column:
    """Year of a date held as text, or NULL when the text is not a date.

    After removing surrounding white space the text reads as a date when it is
    YYYY, YYYY-M[M] or YYYY-M[M]-D[D], the last optionally followed by a space
    or 'T' and anything. A missing month or day means 1; month and day must
    exist in the calendar.
    """
    text = strip_space(c)
    # Once the shape matches, the date part is the text before the first
    # space or 'T', and its fields are split at '-'.
    date_part = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    parts = F.split(date_part, "-")
    year = F.try_element_at(parts, F.lit(1)).try_cast("int")
    month = F.coalesce(F.try_element_at(parts, F.lit(2)).try_cast("int"), F.lit(1))
    day = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(1))
    ok = text.rlike(LOOSE_DATE) & _calendar_ok(year, month, day)
    return F.when(ok, year).cast("int")


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _layout_ok(c, pattern: str, time_optional: bool) -> Column:
    # One regular expression checks the fixed-width shape; the fields are
    # then read by position, so a row costs one match, not one per field.
    text = _col(c)
    year, month, day = _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2)
    hour, minute, second = _field(text, 12, 2), _field(text, 15, 2), _field(text, 18, 2)
    time_ok = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    if time_optional:
        time_ok = (F.length(text) == 10) | time_ok
    ok = text.rlike(pattern) & _calendar_ok(year, month, day) & time_ok
    return F.coalesce(ok, F.lit(False))


def is_timestamp_text(c) -> Column:
    """True when the text is exactly a valid 'YYYY-MM-DD HH:MM:SS'."""
    return _layout_ok(c, TIMESTAMP_TEXT, time_optional=False)


def is_date_optional_time_text(c) -> Column:
    """True when the text is a valid 'YYYY-MM-DD', optionally ' HH:MM:SS'."""
    return _layout_ok(c, DATE_OPTIONAL_TIME_TEXT, time_optional=True)


def timestamp_of_text(c) -> Column:
    """The instant of a valid 'YYYY-MM-DD HH:MM:SS' text read as UTC (whatever
    the session time zone), else NULL."""
    text = _col(c)
    return F.when(is_timestamp_text(text),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
