"""Near-duplicate texts: MinHash with locality-sensitive banding.

Per text (a small vectorised helper): NFC form, lower case, words split at
white space, the set of 5-word shingles as 64-bit hashes, and one bucket for
each band of its MinHash signature. Texts are read and signed once; everything
else is Spark over the signed rows:

1. texts with exactly the same shingle set are grouped; each group is one
   representative, and its members pair with each other at similarity 1;
2. representatives sharing any band of their signature become candidates
   (a pair at Jaccard 0.8 shares a band with probability above 0.999 for
   20 bands of 5 rows);
3. every candidate is checked with its exact Jaccard similarity, computed
   from the hashed shingle sets with ``array_intersect`` / ``array_union``;
4. surviving representative pairs expand to their members.

Only pairs that can be near copies are ever formed: identical texts never
enter the banding step, and no pair is formed without a shared band.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 5
_MASK = (1 << 31) - 1


def _coefficients(n: int, seed: int = 20240601):
    rng = np.random.default_rng(seed)
    a = rng.integers(1, _MASK, size=n, dtype=np.int64)
    b = rng.integers(0, _MASK, size=n, dtype=np.int64)
    return a, b


def shingle_set(text: str | None, k: int = SHINGLE_WORDS) -> list[str]:
    """Distinct runs of ``k`` consecutive words, sorted; empty when the text
    has fewer than ``k`` words."""
    if text is None:
        return []
    words = unicodedata.normalize("NFC", text).lower().split()
    if len(words) < k:
        return []
    return sorted({" ".join(words[i:i + k]) for i in range(len(words) - k + 1)})


SIGNED = (
    T.StructField("set_key", T.StringType()),
    T.StructField("shingles", T.ArrayType(T.LongType())),
    T.StructField("buckets", T.ArrayType(T.LongType())),
)


def _signer(bands: int, rows: int, k: int):
    """For each text with shingles: id, a key of its shingle set, the set as
    64-bit hashes, and one bucket per band of MinHash values."""
    a, b = _coefficients(bands * rows)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text, k)
                if not found:
                    continue
                hashes = np.array([xxhash.xxh64_intdigest(s.encode("utf-8")) for s in found], np.uint64)
                low = (hashes & np.uint64(_MASK)).astype(np.int64)
                least = ((np.outer(a, low) + b[:, None]) % _MASK).min(axis=1).reshape(bands, rows)
                buckets = np.array([xxhash.xxh64_intdigest(v.tobytes(), band) for band, v in enumerate(least)], np.uint64)
                whole = xxhash.xxh3_128_hexdigest("\n".join(found).encode("utf-8"))
                out.append((key, whole, hashes.view(np.int64), buckets.view(np.int64)))
            yield pd.DataFrame(out, columns=["id", *(f.name for f in SIGNED)])

    return sign


def jaccard(a, b):
    """Exact Jaccard similarity of two arrays of distinct values."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter / union


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         bands: int = BANDS, rows: int = ROWS, k: int = SHINGLE_WORDS) -> DataFrame:
    """id_a < id_b pairs whose shingle sets have Jaccard >= ``threshold``:
    ``{id}_a``, ``{id}_b``, similarity. Ids are unique in ``docs``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInPandas(_signer(bands, rows, k), T.StructType([texts.schema["id"], *SIGNED])).checkpoint()
    # 1. identical shingle sets: one representative per set.
    reps = signed.groupBy("set_key").agg(F.min("id").alias("rep"))
    members = signed.select("id", "set_key").join(reps, "set_key").select("id", "rep").checkpoint()
    same = (
        members.alias("x").join(members.alias("y"), F.col("x.rep") == F.col("y.rep"))
        .where(F.col("x.id") < F.col("y.id"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.lit(1.0).alias("similarity"))
    )
    # 2. candidates: representatives sharing a band.
    groups = signed.join(members.where("id = rep").select("id"), "id", "left_semi").select(
        F.col("id").alias("rep"), "shingles", "buckets").checkpoint()
    filed = groups.select("rep", F.explode("buckets").alias("bucket"))
    candidates = (
        filed.alias("p").join(filed.alias("q"), "bucket")
        .where(F.col("p.rep") < F.col("q.rep"))
        .select(F.col("p.rep").alias("ra"), F.col("q.rep").alias("rb"))
        .distinct()
    )
    # 3. exact similarity of every candidate.
    sets = groups.select("rep", "shingles")
    verified = (
        candidates.join(sets.withColumnRenamed("rep", "ra").withColumnRenamed("shingles", "sa"), "ra")
        .join(sets.withColumnRenamed("rep", "rb").withColumnRenamed("shingles", "sb"), "rb")
        .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    # 4. members of both representatives pair up.
    ma = members.withColumnRenamed("rep", "ra").withColumnRenamed("id", "ia")
    mb = members.withColumnRenamed("rep", "rb").withColumnRenamed("id", "ib")
    across = verified.join(ma, "ra").join(mb, "rb").select(
        F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b"), "similarity"
    )
    return same.unionByName(across).select(
        F.col("a").alias(f"{id_col}_a"), F.col("b").alias(f"{id_col}_b"), "similarity"
    )
