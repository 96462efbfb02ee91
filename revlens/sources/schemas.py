"""Declared fields of the five datasets as an export delivers them.

Lines carry more fields (attributes, friends, ...); only these are loaded.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DECLARED = {
    "business": _struct(("business_id", S), ("name", S), ("city", S), ("state", S), ("stars", D),
                        ("review_count", L)),
    "review": _struct(("review_id", S), ("business_id", S), ("user_id", S), ("stars", L), ("useful", L),
                      ("date", S)),
    "tip": _struct(("business_id", S), ("user_id", S), ("date", S)),
    "user": _struct(("user_id", S), ("review_count", L), ("member_since", S)),
    "photos": _struct(("photo_id", S), ("business_id", S), ("label", S)),
}

# The datasets the reports need, by exact name.
REQUIRED = ("business", "review", "tip", "user", "photos")
