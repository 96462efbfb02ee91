"""Export archives (tar, tar.gz, tar.bz2, tar.xz) read as Spark jobs.

Nothing is extracted to disk: tasks read member bytes straight from the
archive file and emit rows, so a member path can never write outside a
target and only regular files are ever read.

* ``archive_entries`` lists every member of many archives, one task per
  archive. A plain tar is read by seeking from header to header.
* ``archive_lines`` emits the lines of all dataset files with their byte
  offsets. Plain tars are split into byte ranges across tasks; a range owns
  the lines that start inside it, so every line is emitted exactly once
  however the work is split. A compressed archive cannot be split and is
  streamed by one task.
* ``land_datasets`` writes those lines once into a landing area partitioned
  by dataset, as Parquet, for later jobs to read in parallel.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import tarfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.names import dataset_name, is_dataset_file
from revlens.sources import fs

DEFAULT_SPLIT_BYTES = 64 << 20
MAX_TASKS = 100_000
_BATCH = 8192

ENTRY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("data_offset", T.LongType()),
    T.StructField("compressed", T.BooleanType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

_MAGIC = (b"\x1f\x8b", b"BZh", b"\xfd7zXZ\x00")


class ArchiveError(RuntimeError):
    """A missing, unreadable or truncated archive."""


# ------------------------------------------------------------------ listing
def list_archives(spark: SparkSession, archives: str | Sequence[str]) -> DataFrame:
    """(path, archive) for a folder of archives (searched recursively) or an
    explicit list of archive paths. Missing inputs raise, naming them all.

    ``archive`` is the path inside the folder, so that archives of one name in
    different folders stay apart; in a list, it is the file name, or the whole
    path where names repeat.
    """
    file_name = F.substring_index("path", "/", -1)
    if isinstance(archives, str):
        if not fs.exists(archives):
            raise ArchiveError(f"missing archive folder: {archives}")
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(archives).select("path")
        )
        root = F.lit(fs.resolve(archives)[1].rstrip("/") + "/")
        begins = F.instr("path", root)
        name = F.when(begins > 0, F.substring("path", begins + F.length(root), F.length("path"))).otherwise(file_name)
    else:
        missing = [a for a in archives if not fs.exists(a)]
        if missing:
            raise ArchiveError(f"missing archives: {', '.join(missing)}")
        files = spark.read.format("binaryFile").load(list(archives)).select("path")
        repeated = len({a.rstrip("/").rsplit("/", 1)[-1] for a in archives}) < len(set(archives))
        name = F.col("path") if repeated else file_name
    is_tar = file_name.rlike(r"\.(tar|tar\.gz|tgz|tar\.bz2|tbz2|tar\.xz|txz)$")
    return files.where(is_tar).select("path", name.alias("archive"))


def _kind(ti: tarfile.TarInfo) -> str:
    if ti.isreg():
        return "file"
    if ti.isdir():
        return "dir"
    if ti.issym():
        return "symlink"
    if ti.islnk():
        return "hardlink"
    return "other"


def _is_compressed(f) -> bool:
    head = f.read(6)
    f.seek(0)
    return any(head.startswith(m) for m in _MAGIC)


def _decompressed(f):
    """A reader of the decompressed bytes, or None for a plain tar. These
    readers raise EOFError when the compressed stream is cut short."""
    head = f.read(6)
    f.seek(0)
    if head.startswith(b"\x1f\x8b"):
        return gzip.GzipFile(fileobj=f, mode="rb")
    if head.startswith(b"BZh"):
        return bz2.BZ2File(f, mode="rb")
    if head.startswith(b"\xfd7zXZ\x00"):
        return lzma.LZMAFile(f, mode="rb")
    return None


class _Member(tarfile.TarInfo):
    """A member header. Python takes a missing end marker or a damaged later
    header for the end of an archive; here both are errors."""

    @classmethod
    def fromtarfile(cls, tar):
        try:
            return super().fromtarfile(tar)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as e:
            raise tarfile.ReadError(f"no valid header or end marker at byte {tar.offset}: {e}") from e


def _open_tar(path: str, f):
    """(tar, stream): a seekable tar for plain archives (stream None), or a
    sequential one over the decompressed stream."""
    stream = _decompressed(f)
    try:
        tar = tarfile.open(fileobj=f, mode="r:", tarinfo=_Member) if stream is None else tarfile.open(fileobj=stream, mode="r|", tarinfo=_Member)
    except (tarfile.TarError, EOFError, OSError) as e:
        raise ArchiveError(f"unreadable archive {path}: {e}") from e
    return tar, stream


def _finish(path: str, stream) -> None:
    """Read a compressed stream to its end so a cut-off archive is noticed."""
    if stream is None:
        return
    try:
        while stream.read(1 << 20):
            pass
    except (EOFError, OSError) as e:
        raise ArchiveError(f"truncated archive {path}: {e}") from e


def _entries_of(path: str, archive: str) -> Iterator[tuple]:
    with fs.open_input(path) as f:
        total = f.size()
        tar, stream = _open_tar(path, f)
        compressed = stream is not None
        try:
            for ti in tar:
                size = ti.size if ti.isreg() else 0
                if not compressed and ti.offset_data + size > total:
                    raise ArchiveError(f"truncated archive {path}: member {ti.name} runs past the end")
                yield (path, archive, ti.name.rstrip("/"), _kind(ti), int(size), int(ti.offset_data), compressed)
            _finish(path, stream)
        except (tarfile.TarError, EOFError, OSError, ValueError) as e:
            raise ArchiveError(f"truncated or corrupt archive {path}: {e}") from e
        finally:
            tar.close()


def _entries_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for pdf in batches:
        for path, archive in zip(pdf["path"], pdf["archive"]):
            for row in _entries_of(path, archive):
                rows.append(row)
                if len(rows) >= _BATCH:
                    yield pd.DataFrame(rows, columns=ENTRY_SCHEMA.fieldNames())
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=ENTRY_SCHEMA.fieldNames())


def _entries_frame(files: DataFrame) -> DataFrame:
    # Each archive is read by one task; the file list is tiny next to the data.
    n = files.count()
    return files.repartition(max(1, min(n, MAX_TASKS)), "path").mapInPandas(_entries_task, ENTRY_SCHEMA)


def archive_entries(spark: SparkSession, archives: str | Sequence[str]) -> DataFrame:
    """Every member of every archive, one task per archive: path, archive,
    member, kind, size_bytes, data_offset, compressed."""
    return _entries_frame(list_archives(spark, archives))


def archive_manifest(spark: SparkSession, archives: str | Sequence[str]) -> DataFrame:
    """archive, member, kind, size_bytes of every archive entry."""
    return archive_entries(spark, archives).select("archive", "member", "kind", "size_bytes")


# -------------------------------------------------------------------- lines
def _range_lines(f, data_offset: int, size: int, start: int, end: int, chunk: int = 1 << 20):
    """(offset, bytes) of each line of a member that starts in [start, end)."""
    pos = start
    if start > 0:
        f.seek(data_offset + start - 1)
        if f.read(1) != b"\n":
            # Skip the tail of a line that began in an earlier range.
            f.seek(data_offset + start)
            scanned = start
            while True:
                if scanned >= size:
                    return
                block = f.read(min(chunk, size - scanned))
                if not block:
                    return
                nl = block.find(b"\n")
                if nl >= 0:
                    pos = scanned + nl + 1
                    break
                scanned += len(block)
    if pos >= end or pos >= size:
        return
    f.seek(data_offset + pos)
    buf = b""
    buf_start = pos
    while pos < end and pos < size:
        nl = buf.find(b"\n", pos - buf_start)
        if nl < 0:
            remaining = size - (buf_start + len(buf))
            if remaining > 0:
                block = f.read(min(chunk, remaining))
                if not block:
                    raise ArchiveError("archive ended inside a member")
                buf = buf[pos - buf_start:] + block
                buf_start = pos
                continue
            yield pos, buf[pos - buf_start:]
            return
        yield pos, buf[pos - buf_start:nl]
        pos = buf_start + nl + 1


def _decode(raw: bytes) -> str:
    """The line as text. Bytes that aren't UTF-8 are written as \\xNN, which
    keeps them and makes the line invalid JSON, so that it is quarantined."""
    return raw.decode("utf-8", errors="backslashreplace")


def _ranges_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            with fs.open_input(rec.path) as f:
                if _is_compressed(f):
                    raise ArchiveError(f"{rec.path} is compressed but named as a plain tar")
                for off, raw in _range_lines(f, rec.data_offset, rec.size_bytes, rec.range_start, rec.range_end):
                    rows.append((rec.archive, rec.member, rec.dataset, off, _decode(raw)))
                    if len(rows) >= _BATCH:
                        yield pd.DataFrame(rows, columns=LINE_SCHEMA.fieldNames())
                        rows = []
    if rows:
        yield pd.DataFrame(rows, columns=LINE_SCHEMA.fieldNames())


def _member_lines(fileobj) -> Iterator[tuple[int, bytes]]:
    offset = 0
    for raw in fileobj:
        line = raw[:-1] if raw.endswith(b"\n") else raw
        yield offset, line
        offset += len(raw)


def _stream_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for pdf in batches:
        for path, archive in zip(pdf["path"], pdf["archive"]):
            with fs.open_input(path) as f:
                tar, stream = _open_tar(path, f)
                try:
                    for ti in tar:
                        name = ti.name.rstrip("/")
                        base = name.rsplit("/", 1)[-1]
                        if not ti.isreg() or ".json" not in base or base[:1] in (".", "_"):
                            continue
                        ds = base.split(".", 1)[0]
                        member = tar.extractfile(ti)
                        for off, raw in _member_lines(member):
                            rows.append((archive, name, ds, off, _decode(raw)))
                            if len(rows) >= _BATCH:
                                yield pd.DataFrame(rows, columns=LINE_SCHEMA.fieldNames())
                                rows = []
                    _finish(path, stream)
                except (tarfile.TarError, EOFError, OSError, ValueError) as e:
                    raise ArchiveError(f"truncated or corrupt archive {path}: {e}") from e
                finally:
                    tar.close()
    if rows:
        yield pd.DataFrame(rows, columns=LINE_SCHEMA.fieldNames())


def _is_packed(archive) -> "F.Column":
    return ~F.col(archive).rlike(r"\.tar$")


def archive_lines(spark: SparkSession, archives: str | Sequence[str],
                  split_bytes: int = DEFAULT_SPLIT_BYTES) -> DataFrame:
    """archive, member, dataset, byte_offset, line for every line of every
    dataset file (regular members only), blank lines included."""
    if split_bytes <= 0:
        raise ValueError("split_bytes must be positive")
    files = list_archives(spark, archives).checkpoint()
    plain_files = files.where(~_is_packed("archive"))
    entries = _entries_frame(plain_files).where(
        (F.col("kind") == "file") & is_dataset_file("member") & (F.col("size_bytes") > 0)
    ).withColumn("dataset", dataset_name("member"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(split_bytes).cast("long")))
    # The range list is member metadata; writing it once keeps the header
    # pass from running again for the count and for the read.
    ranges = (
        entries.select("*", starts.alias("range_start"))
        .withColumn("range_end", F.least(F.col("range_start") + split_bytes, F.col("size_bytes")))
        .checkpoint()
    )
    n_ranges = ranges.count()
    from_plain = ranges.repartition(max(1, min(n_ranges, MAX_TASKS))).mapInPandas(_ranges_task, LINE_SCHEMA)
    packed = files.where(_is_packed("archive"))
    n_packed = packed.count()
    from_packed = packed.repartition(max(1, min(n_packed, MAX_TASKS)), "path").mapInPandas(_stream_task, LINE_SCHEMA)
    return from_plain.unionByName(from_packed)


# ------------------------------------------------------------------ landing
RUN_PREFIX = "run="
MARKER = "_SUCCESS"


def completed_runs(target: str) -> list[str]:
    """Landing runs under ``target`` that finished (have a marker), oldest first."""
    return [d for d in fs.subdirs(target) if d.startswith(RUN_PREFIX) and fs.exists(f"{target}/{d}/{MARKER}")]


def latest_landing(target: str) -> str:
    runs = completed_runs(target)
    if not runs:
        raise ArchiveError(f"no completed landing under {target}")
    return f"{target.rstrip('/')}/{runs[-1]}"


LANDED_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("dataset", T.StringType()),
])


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landed lines of one run, with ``dataset`` from its partition folder."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landing)


def land_datasets(spark: SparkSession, archives: str | Sequence[str], target: str,
                  overwrite: bool = False, split_bytes: int = DEFAULT_SPLIT_BYTES) -> str:
    """Land every line of every dataset file once; return the landing folder.

    The landing is ``target/run=<id>/dataset=<name>/`` in Parquet, holding
    archive, member, byte_offset and line. Spark's ``_SUCCESS`` marker is
    written after all data, so a completed landing is recognised and never
    redone. A target with anything else in it, such as an unfinished run, makes
    the call raise unless ``overwrite`` is set, which lands a run beside it. Nothing is
    deleted.
    """
    target = target.rstrip("/")
    done = completed_runs(target)
    if done:
        return f"{target}/{done[-1]}"
    if not fs.is_empty(target) and not overwrite:
        raise ArchiveError(f"{target} holds other data or an unfinished landing; pass overwrite=True to land beside it")
    run = fs.next_version(target, RUN_PREFIX)
    lines = archive_lines(spark, archives, split_bytes)
    lines.select("archive", "member", "byte_offset", "line", "dataset").write.partitionBy("dataset").parquet(run)
    return run


def landing_summary(spark: SparkSession, landing: str) -> DataFrame:
    """dataset, members (files per archive and path), lines."""
    return read_landing(spark, landing).groupBy("dataset").agg(
        F.count_distinct("archive", "member").alias("members"),
        F.count(F.lit(1)).alias("lines"),
    )
