import calendar
import io
import os
import re
import tarfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.functions.dates import year_of_date
from revlens.sources import archive


def _python_year(text):
    """The sign-up year rule written plainly in Python."""
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text)
    m = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?", t, flags=re.S | re.A)
    if not m:
        return None
    y = int(m.group(1))
    mo = int(m.group(2)) if m.group(2) else 1
    d = int(m.group(3)) if m.group(3) else 1
    if not 1 <= mo <= 12:
        return None
    days = 29 if mo == 2 and calendar.isleap(y) else calendar.monthrange(2001, mo)[1]
    return y if 1 <= d <= days else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_like = st.builds(
    lambda pad, y, sep1, m, sep2, d, tail: f"{pad}{y}{sep1}{m}{sep2}{d}{tail}{pad}",
    st.sampled_from(["", " ", "\t"]), digits, st.sampled_from(["-", "/", ""]), digits,
    st.sampled_from(["-", "/", ""]), digits, st.sampled_from(["", " 10:00:00", "T08:30", " x", "Z"]),
)
texts = st.one_of(date_like, st.text(max_size=12), st.none())


@settings(max_examples=120, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_year_reading_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(year_of_date("t")).collect()]
    assert got == [_python_year(v) for v in values]


line_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n"), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, max_size=12), st.booleans(), st.integers(min_value=1, max_value=9))
def test_split_scan_is_an_exact_round_trip(spark, lines, final_newline, split):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    body = "\n".join(lines) + ("\n" if final_newline and lines else "")
    data = body.encode("utf-8")
    with tarfile.open(os.path.join(folder, "x.tar"), "w") as tar:
        info = tarfile.TarInfo("d/review.json")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    got = sorted((r.byte_offset, r.line) for r in archive.archive_lines(spark, folder, split_bytes=split).collect())
    want, off = [], 0
    parts = body.split("\n")
    if body.endswith("\n"):
        parts = parts[:-1]
    if body:
        for p in parts:
            want.append((off, p))
            off += len(p.encode("utf-8")) + 1
    assert got == want


def test_reports_survive_repartitioning(spark, odd):
    from revlens.plans import reports
    from revlens.tables import load
    t = load(spark, odd)
    base = reports.report_suite({n: t[n] for n in ("business", "review", "tip", "users", "photos")}).collect()
    shuffled = {n: t[n].repartition(13) for n in ("business", "review", "tip", "users", "photos")}
    again = reports.report_suite(shuffled).collect()
    one = reports.report_suite({n: t[n].coalesce(1) for n in shuffled}).collect()
    key = sorted
    assert key(map(tuple, base)) == key(map(tuple, again)) == key(map(tuple, one))


def _python_dataset(path):
    name = path.rsplit("/", 1)[-1]
    ok = ".json" in name and not name.startswith((".", "_"))
    return ok, (name.split(".", 1)[0] if ok else None)


path_part = st.lists(st.sampled_from(list("abJS._-/é") + [".json", ".JSON", "json", "/"]), max_size=6).map("".join)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.builds(lambda a, b, c: a + b + c, path_part, path_part, path_part), min_size=1, max_size=40))
def test_dataset_rule_matches_plain_rule(spark, paths):
    from revlens.functions.names import dataset_name, is_dataset_file
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [(r[0], r[1]) for r in df.select(is_dataset_file("p"), dataset_name("p")).collect()]
    assert got == [_python_dataset(p) for p in paths]


small_ids = st.sampled_from(["a", "b", "c", None])
maybe_int = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.integers(0, 2), maybe_int,
                          st.one_of(st.none(), st.sampled_from(["x", "y", "é"])), small_ids),
                min_size=1, max_size=25))
def test_current_version_matches_plain_sort(spark, rows):
    import datetime as dt
    from revlens.operators.dedupe import current_reviews
    base = dt.datetime(2020, 1, 1)
    data = [(rid, base + dt.timedelta(days=d), u, t, b) for rid, d, u, t, b in rows]
    df = spark.createDataFrame(data, "review_id string, ingested_at timestamp, useful bigint, text string, "
                                     "business_id string")

    def key(r):
        # Later arrival, then higher useful, greater text, then business_id; NULL lowest.
        return tuple((v is not None, v if v is not None else "") if isinstance(v, str) or v is None
                     else (True, v) for v in (r[1], r[2], r[3], r[4]))

    want = {}
    for r in data:
        if r[0] not in want or key(r) > key(want[r[0]]):
            want[r[0]] = r
    got = {r.review_id: tuple(r) for r in current_reviews(df).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["b1", "b2", "b3"]), st.sampled_from(["X", "Y", None])), max_size=6),
    st.lists(st.tuples(st.sampled_from(["b1", "b2", "b4"]), small_ids), max_size=12),
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), maybe_int), max_size=6),
)
def test_counter_sums_match_naive_triple_join(spark, business, tip, users):
    from pyspark.sql import functions as F
    from revlens.plans.reports import city_user_review_counter_sums
    b = spark.createDataFrame(business, "business_id string, city string")
    t = spark.createDataFrame(tip, "business_id string, user_id string")
    u = spark.createDataFrame(users, "user_id string, review_count bigint")
    naive = (b.join(t, "business_id").join(u, "user_id").groupBy("city", "user_id")
             .agg(F.sum("review_count").alias("review_count")))
    got = sorted(map(tuple, city_user_review_counter_sums(b, t, u).collect()), key=repr)
    assert got == sorted(map(tuple, naive.select("city", "user_id", "review_count").collect()), key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 10_000)),
                min_size=1, max_size=80, unique_by=lambda r: r),
       st.integers(min_value=1, max_value=9))
def test_next_row_matches_window(spark, rows, partitions):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from revlens.operators.sequence import with_next
    df = spark.createDataFrame([(k, t, t * 3) for k, t in rows], "k string, t int, v int")
    got = {(r.k, r.t): r.nv for r in with_next(df, "k", ["t"], "v", "nv", partitions=partitions).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): r.nv for r in df.select("k", "t", F.lead("v").over(w).alias("nv")).collect()}
    assert got == want
