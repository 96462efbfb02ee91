"""Deliver each review once from a feed that repeats deliveries and edits.

The first batch that holds a review emits its first arrival -- the earliest
``ingested_at``, then the lowest ``useful`` and the least ``text`` (NULLs
lowest) among that batch's copies; later repeats and edits emit nothing. The
copies of a batch are sorted together, whole columns at a time, and the ids
already delivered stay in the query's state. The file sink's log and the
checkpointed state make the output exactly-once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ORDER = ["ingested_at", "useful", "text"]
# A batch is sorted in so many parts, so that a part of a large one stays small.
PARTS = 128


def _first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    some = [b for b in batches if b.num_rows]
    if not some:
        return
    rows = pa.Table.from_batches(some)
    order = ["review_id", *ORDER, *(c for c in rows.column_names if c not in ORDER and c != "review_id")]
    by = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order], null_placement="at_start")
    ids = rows["review_id"].take(by).combine_chunks()
    first = pa.concat_arrays([pa.array([True]), pc.not_equal(ids[1:], ids[:-1])])
    yield from rows.take(by.filter(first)).to_batches()


def dedupe_stream(reviews: DataFrame) -> DataFrame:
    """The first arrival of each review_id, as an append-only stream."""
    firsts = reviews.repartition(PARTS, "review_id").mapInArrow(_first_arrivals, reviews.schema)
    return firsts.dropDuplicates(["review_id"])


def start(reviews: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append first arrivals to Parquet at ``output``."""
    writer = (
        dedupe_stream(reviews).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)
