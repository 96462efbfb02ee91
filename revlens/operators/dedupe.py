"""Choosing one version per key.

A feed that redelivers rows and sends edits leaves several rows per key. The
chosen version is the maximum (or minimum) of a struct whose leading fields
are the ordering keys; struct comparison puts NULL fields lowest. This is a
plain aggregate, so Spark combines partial results on the map side before
the shuffle: repeated deliveries collapse early and a hot key never gathers
all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_version(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row by ``order``.

    Ties on ``order`` fall to the remaining columns, so identical repeated
    rows collapse to one and the choice is repeatable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)]).alias("_v")
    agg = F.max(packed) if latest else F.min(packed)
    chosen = df.groupBy(*keys).agg(agg.alias("_v"))
    return chosen.select(*keys, *[F.col("_v")[c].alias(c) for c in (*order, *rest)]).select(*df.columns)


REVIEW_VERSION_ORDER = ("ingested_at", "useful", "text")


def current_reviews(review: DataFrame) -> DataFrame:
    """The current version of each review.

    Latest ``ingested_at`` wins; ties go to the highest ``useful`` and then the
    greatest ``text`` (NULLs lowest). Identical redeliveries collapse. Copies
    that still tie are told apart by their other columns in table order with
    NULL lowest, so the most complete copy is kept.
    """
    return pick_version(review, "review_id", REVIEW_VERSION_ORDER, latest=True)


# Ids of this many reviews are small enough to send to every task.
FEW_REVIEWS = 200_000


def latest_values(review: DataFrame, columns: Sequence[str]) -> DataFrame:
    """review_id, ``columns`` and ``_tied`` for the last arrived, most useful
    copies of each review. ``_tied`` is true where such copies differ in
    ``columns``, so that only their texts can tell which one is current."""
    kinds = F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])
    newest = review.groupBy("review_id").agg(
        F.max(F.struct("ingested_at", "useful", kinds.alias("_kind"), *[F.col(c).alias(f"_{c}") for c in columns])).alias("_v"),
        F.max(F.struct("ingested_at", "useful", F.bitwise_not(kinds).alias("_kind"))).alias("_w"),
    )
    return newest.select("review_id", *[F.col(f"_v._{c}").alias(c) for c in columns],
                         (F.col("_v._kind") != F.bitwise_not(F.col("_w._kind"))).alias("_tied"))


def current_values(review: DataFrame, *columns: str) -> DataFrame:
    """review_id and ``columns`` of each review's current version.

    The same rows as ``current_reviews``, without moving every text: texts are
    read only to settle the few reviews whose latest copies tie and yet differ
    in these columns.
    """
    values = latest_values(review, columns).checkpoint()
    tied = values.where("_tied").select("review_id")
    few = tied.count()
    settled = values.where(~F.col("_tied")).drop("_tied")
    if not few:
        return settled
    copies = review.join(F.broadcast(tied) if few <= FEW_REVIEWS else tied, "review_id", "left_semi")
    return settled.unionByName(current_reviews(copies).select("review_id", *columns))


def first_arrivals(review: DataFrame) -> DataFrame:
    """The first arrival of each review: earliest ``ingested_at``, then the
    lowest ``useful`` and the least ``text`` (NULLs lowest)."""
    return pick_version(review, "review_id", REVIEW_VERSION_ORDER, latest=False)
