"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label_sample(rows: DataFrame, label: str, rows_per_label: int, id_column: str = "doc_id") -> list:
    """About ``rows_per_label`` rows of every label, never over twice that many
    in all per label on average; the same rows for the same input.

    Rows are chosen by a hash of their id against a share that follows from the
    label's row count, so only the sample leaves the executors.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return []
    spread = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, n in sorted(counts.items()):
        chosen = chosen | ((F.col(label) == F.lit(value)) & (spread < F.lit(min(1.0, rows_per_label / n))))
    return rows.where(chosen).limit(2 * rows_per_label * len(counts)).collect()
