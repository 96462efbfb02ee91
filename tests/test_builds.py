import pytest
from pyspark.sql import functions as F

from oracle import assert_same, normalize
from revlens import jobs
from revlens.plans import changes, publish
from revlens.sources import exports, ingest
from revlens.streaming import cities
from revlens.streaming import jobs as stream_jobs
from revlens.tables import DATASETS, load


@pytest.mark.parametrize("job, sql", [
    (jobs.publish_clean_tables, publish.PUBLISH_CLEAN_TABLES_SQL),
    (jobs.export_changes, exports.EXPORT_CHANGES_SQL),
    (stream_jobs.stream_city_report, stream_jobs.STREAM_CITY_REPORT_SQL),
], ids=["publish", "exports", "cities"])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_publishing_again_keeps_the_build_and_clean_tables_stay_clean(spark, odd, scratch):
    tables = {n: load(spark, odd)[n] for n in DATASETS}
    first = normalize(publish.publish_clean_tables(tables, f"{scratch}/a").collect())
    assert normalize(publish.publish_clean_tables(tables, f"{scratch}/a").collect()) == first
    assert len(ingest.complete_versions(f"{scratch}/a")) == 1
    clean = {n: publish.read_published(spark, f"{scratch}/a", n) for n in DATASETS}
    assert {n: t.schema.names for n, t in clean.items()} == {n: t.schema.names for n, t in tables.items()}
    again = publish.publish_clean_tables(clean, f"{scratch}/b")
    assert again.where("repeats + orphans > 0 or published <> rows_in").count() == 0


def test_city_report_ignores_order_repeats_and_batches(spark, odd, scratch):
    t = load(spark, odd)
    cities.begin(scratch, t.business)
    for batch, part in enumerate((2, 0, 1, 0, 2)):
        some = t.business_updates.where(F.pmod(F.col("change_id"), F.lit(3)) == part)
        cities.apply_batch(spark, scratch, some, batch, snapshot_every=2)
        cities.apply_batch(spark, scratch, some, batch, snapshot_every=2)
    merged = changes.upsert_business_updates(t.business, t.business_updates)
    expected = merged.groupBy("city").agg(F.count(F.lit(1)), F.sum("review_count"))
    assert normalize(cities.city_report(spark, scratch).collect()) == normalize(expected.collect())
