"""Text keys that need Unicode rules Spark SQL does not offer built in."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _city_key_one(value):
    if value is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", value).split()).lower()
    return key or None


@F.pandas_udf(T.StringType())
def city_key(city: pd.Series) -> pd.Series:
    """Canonical spelling of a city name.

    NFC form, surrounding white space removed, inner runs of white space made
    one space, lower-cased; empty text gives NULL. Case, padding and NFC/NFD
    variants of one name get one key.
    """
    return city.map(_city_key_one, na_action="ignore").astype(object)


def compact_json(*cols) -> Column:
    """A compact JSON object of the columns, NULLs written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
