"""Damaged, late or oddly stored input must never be lost silently."""

import io
import pathlib
import tarfile

import pytest
from pyspark.sql import functions as F

from revlens.functions.dates import timestamp_of_text
from revlens.operators.sequence import with_next
from revlens.plans import reports
from revlens.plans.changes import apply_updates
from revlens.sources import archive, catalog, jsonl
from revlens.sources.schemas import DECLARED
from revlens.streaming.common import table_stream


def test_strict_json(spark):
    cases = {
        '{"business_id":"b","stars":4.5}': None,
        ' {"business_id":"b"} ': None,
        "{'business_id':'b'}": "malformed",
        '{"business_id":"b"}] junk': "malformed",
        '{"business_id":"b"},1] junk': "malformed",
        '{"business_id":"b"} {"business_id":"c"}': "malformed",
        '{"business_id":"b\x01"}': "malformed",
        '{"business_id":"b","stars":"NaN"}': "type_mismatch",
        '{"business_id":"b","stars":"four"}': "type_mismatch",
    }
    lines = spark.createDataFrame([(c,) for c in cases], "line string")
    found = {r["line"]: r["reason"] for r in jsonl.parse_lines(lines, DECLARED["business"]).collect()}
    assert found == cases


def test_dates_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("2020-01-01 10:00:00",), ("2020-01-01 10:00:00\n",)], "date string")
    assert [r[0] is None for r in rows.select(timestamp_of_text("date")).collect()] == [False, True]


def test_stream_reads_a_table_of_part_files_and_no_other_table(spark, scratch):
    spark.range(10).repartition(3).write.parquet(f"{scratch}/business.parquet")
    spark.range(5).write.parquet(f"{scratch}/business_updates.parquet")
    query = (table_stream(spark, scratch, "business").writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/state").start(f"{scratch}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 10


@pytest.mark.parametrize("packing", ["", ":gz"])
def test_damaged_archives_are_not_landed(spark, scratch, packing):
    whole = io.BytesIO()
    with tarfile.open(fileobj=whole, mode="w") as tar:
        for name in ("review.json", "tip.json", "user.json"):
            info = tarfile.TarInfo(name)
            info.size = 3
            tar.addfile(info, io.BytesIO(b"{}\n"))
    data = whole.getvalue()
    damaged = {"cut": data[:1024], "header": data[:1024] + b"x" * 512 + data[1536:]}
    for name, content in {"good": data, **damaged}.items():
        path = f"{scratch}/{name}.tar{packing.replace(':', '.')}"
        with open(path, "wb") as f:
            if packing:
                import gzip
                content = gzip.compress(content)
            f.write(content)
        if name == "good":
            landing = archive.land_datasets(spark, path, f"{scratch}/landing-{name}")
            assert archive.read_landing(spark, landing).count() == 3
        else:
            with pytest.raises(Exception, match="archive"):
                archive.land_datasets(spark, path, f"{scratch}/landing-{name}")
            assert not archive.completed_runs(f"{scratch}/landing-{name}")
    with pytest.raises(archive.ArchiveError, match="other data"):
        archive.land_datasets(spark, f"{scratch}/good.tar{packing.replace(':', '.')}", scratch)


def test_a_late_change_with_a_lower_id_counts(spark, scratch):
    columns = "change_id long, business_id string, op string, changed_at timestamp, name string, city string, state string, stars double, review_count long, is_open long"
    none = spark.createDataFrame([], "business_id string, name string, city string, state string, stars double, review_count long, is_open long")

    def feed(*ids):
        return spark.createDataFrame([(i, f"b{i}", "upsert", None, "n", "c", "s", 1.0, i, 1) for i in ids], columns).withColumn(
            "changed_at", F.timestamp_seconds("change_id"))

    apply_updates(spark, f"{scratch}/table", none, feed(1, 9))
    table = apply_updates(spark, f"{scratch}/table", none, feed(5))
    assert {r["business_id"] for r in table.collect()} == {"b1", "b5", "b9"}


def test_next_row_over_many_partitions(spark):
    rows = spark.range(500_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 1000)).alias("key"),
        F.xxhash64("id").alias("at"), "id", F.repeat(F.lit("x"), 20).alias("payload"))
    found = with_next(rows, "key", ["at", "id"], "id", "next", partitions=23)
    from pyspark.sql import Window

    expected = rows.withColumn("next", F.lead("id").over(Window.partitionBy("key").orderBy("at", "id")))
    digest = F.sum(F.xxhash64("key", "at", "id", "payload", F.coalesce("next", F.lit(-1))).cast("decimal(38,0)"))
    assert found.agg(digest, F.count("next")).first() == expected.agg(digest, F.count("next")).first()


def test_reports_from_a_folder_of_json_files(spark, scratch):
    # Invented records; this export names the sign-up date "joined".
    files = {
        "a/user.json": '{"user_id":"u","joined":"2015-01-01 00:00:00","review_count":3}\n',
        "a/tip.1.json": '{"user_id":"u","business_id":"b","date":"2016-01-01 00:00:00"}\n' * 2,
        "_b/.c/tip.2.json": "", "extra.json": '{"x":1,"y":{"z":"deep"}}\n',
    }
    for name, text in files.items():
        path = pathlib.Path(scratch, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    assert {r["path"] for r in catalog.dataset_catalog(spark, scratch).collect()} == set(files)
    rows = reports.report_suite_from_json(spark, scratch, ["top_early_tippers"], renames={"user": {"joined": "member_since"}}).collect()
    assert len(rows) == 1
    assert catalog.load_json_folder(spark, scratch, ["extra"])["extra"].select("y.z").first()[0] == "deep"
    with pytest.raises(catalog.MissingDatasetsError, match="photos, review"):
        catalog.load_json_folder(spark, scratch, ["photos", "review", "tip"])
    users = catalog.load_json_folder(spark, scratch, ["user"], renames={"user": {"joined": "member_since"}}, infer=True)["user"]
    assert users.select("user_id", "member_since", "review_count").first() == ("u", "2015-01-01 00:00:00", 3)
    # No line of the tips has a compliment count or an author under another name.
    assert catalog.load_json_folder(spark, scratch, ["tip"], infer=True)["tip"].count() == 2
    for infer in (False, True):
        with pytest.raises(ValueError, match="author"):
            catalog.load_json_folder(spark, scratch, ["tip"], renames={"tip": {"author": "user_id"}}, infer=infer)
