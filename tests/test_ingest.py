import io
import os
import tarfile

import pytest

from revlens.functions.names import dataset_name, is_dataset_file
from revlens.sources import archive, catalog, ingest, jsonl


def test_dataset_file_rule(spark):
    paths = ["a/b/tip.json", "review.2018.json", "user.json.gz", "photos.jsonl", "terms.pdf",
             "x.json/notes.txt", "._tip.json", "_meta.json", "Business.json", "dir.json/Photo.JSON.json"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [(r[0], r[1]) for r in df.select(is_dataset_file("p"), dataset_name("p")).collect()]
    assert got == [(True, "tip"), (True, "review"), (True, "user"), (True, "photos"), (False, None),
                   (False, None), (False, None), (False, None), (True, "Business"), (True, "Photo")]


def test_json_scan_rules(spark):
    lines = [
        '{"review_id": "r1", "stars": 4, "useful": 2, "date": "2020-01-01 00:00:00", "extra": {"a": [1]}}',
        '{"review_id": "r2", "stars": "four"}',
        '{"review_id": "r3", "useful": 123456789012345678901234}',
        '{"review_id": "r4"',
        '  {"review_id": "r5 caf\\u00e9 ☕"}\r',
        '',
        '   ',
        '{"review_id": "r6"} trailing',
        '[{"review_id": "r7"}]',
        'null',
    ]
    raw = spark.createDataFrame(
        [("a.tar", "review.json", i + 1, line) for i, line in enumerate(lines)],
        "archive string, member string, line_no bigint, line string",
    )
    got = {r.line_no: r for r in jsonl.json_scan(raw).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 8, 9, 10]
    assert (got[1].review_id, got[1].stars, got[1].useful, got[1].corrupt) == ("r1", 4, 2, False)
    assert (got[2].review_id, got[2].stars, got[2].corrupt) == ("r2", None, True)
    assert (got[3].review_id, got[3].useful, got[3].corrupt) == ("r3", None, True)
    assert (got[4].review_id, got[4].corrupt) == (None, True)
    assert (got[5].review_id, got[5].corrupt) == ("r5 café ☕", False)
    for n in (8, 9, 10):
        assert (got[n].review_id, got[n].corrupt) == (None, True)
    reasons = {r.line_no: r.reason for r in jsonl.quarantine_bad_lines(raw).collect()}
    assert reasons == {2: "type_mismatch", 3: "type_mismatch", 4: "malformed", 8: "malformed",
                       9: "malformed", 10: "malformed"}


def _tar(path, members, mode="w", extra=None):
    with tarfile.open(path, mode) as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
        for info in extra or []:
            tar.addfile(info)


MEMBERS = [
    ("business.json", b'{"business_id":"b1","name":"Caf\xc3\xa9"}\n\n{"business_id":"b2"}\n'),
    ("data/review.2018.json", "{\"review_id\":\"r1\",\"text\":\"ééé☕☕\"}\r\n{\"review_id\":\"r2\"}".encode()),
    ("a/tip.json", b'{"business_id":"b1"}\n'),
    ("b/tip.json", b'{"business_id":"b2"}\n{"business_id":"b3"}\n'),
    ("._user.json", b"\x00\x05resource fork"),
    ("x.json/notes.txt", b"not data\n"),
    ("photos.jsonl", b""),
]


def _expected_lines():
    out = []
    for name, data in MEMBERS:
        base = name.rsplit("/", 1)[-1]
        if ".json" not in base or base[0] in "._" or not data:
            continue
        off = 0
        parts = data.split(b"\n")
        if data.endswith(b"\n"):
            parts = parts[:-1]
        for p in parts:
            out.append((name, base.split(".")[0], off, p.decode()))
            off += len(p) + 1
    return sorted(out)


@pytest.mark.parametrize("mode,ext", [("w", ".tar"), ("w:gz", ".tar.gz"), ("w:bz2", ".tar.bz2")])
@pytest.mark.parametrize("split", [1, 3, 7, 64 << 20])
def test_archive_lines_exactly_once(spark, scratch, mode, ext, split):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    _tar(os.path.join(folder, "export" + ext), MEMBERS, mode)
    rows = archive.archive_lines(spark, folder, split_bytes=split).collect()
    got = sorted((r.member, r.dataset, r.byte_offset, r.line) for r in rows)
    assert got == _expected_lines()
    assert {r.archive for r in rows} == {"export" + ext}


def test_manifest_lists_everything_and_reads_no_links(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    d = tarfile.TarInfo("data")
    d.type = tarfile.DIRTYPE
    link = tarfile.TarInfo("evil.json")
    link.type = tarfile.SYMTYPE
    link.linkname = "/etc/passwd"
    _tar(os.path.join(folder, "x.tar"), MEMBERS + [("../escape.json", b'{"a":1}\n')], extra=[d, link])
    man = {(r.member, r.kind, r.size_bytes) for r in archive.archive_manifest(spark, folder).collect()}
    assert ("data", "dir", 0) in man and ("evil.json", "symlink", 0) in man
    assert ("../escape.json", "file", 8) in man
    assert ("._user.json", "file", len(MEMBERS[4][1])) in man
    lines = archive.archive_lines(spark, folder).collect()
    assert "evil.json" not in {r.member for r in lines}
    assert not os.path.exists(os.path.join(scratch, "escape.json"))


def test_landing_once_marker_and_truncation(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    _tar(os.path.join(folder, "e.tar.gz"), MEMBERS, "w:gz")
    target = os.path.join(scratch, "landing")
    first = archive.land_datasets(spark, folder, target)
    summary = {r.dataset: (r.members, r.lines) for r in archive.landing_summary(spark, first).collect()}
    assert summary == {"business": (1, 3), "review": (1, 2), "tip": (2, 3)}
    again = archive.land_datasets(spark, folder, target)
    assert again == first
    assert archive.completed_runs(target) == [os.path.basename(first)]

    broken_in = os.path.join(scratch, "broken")
    os.makedirs(broken_in)
    with open(os.path.join(folder, "e.tar.gz"), "rb") as src:
        data = src.read()
    with open(os.path.join(broken_in, "e.tar.gz"), "wb") as dst:
        dst.write(data[: len(data) // 2])
    broken_target = os.path.join(scratch, "landing2")
    with pytest.raises(Exception):
        archive.land_datasets(spark, broken_in, broken_target)
    assert archive.completed_runs(broken_target) == []
    with pytest.raises(archive.ArchiveError):
        archive.land_datasets(spark, folder, broken_target)
    fresh = archive.land_datasets(spark, folder, broken_target, overwrite=True)
    assert archive.completed_runs(broken_target) == [os.path.basename(fresh)]


def test_missing_archive_raises(spark, scratch):
    with pytest.raises(archive.ArchiveError):
        archive.archive_lines(spark, [os.path.join(scratch, "nope.tar")])


def test_archives_of_one_name_stay_apart(spark, scratch):
    for day in ("mon", "tue"):
        os.makedirs(f"{scratch}/in/{day}")
        _tar(f"{scratch}/in/{day}/export.tar", [("tip.json", b"{}\n" * (1 + (day == "tue")))])
    found = archive.archive_manifest(spark, f"{scratch}/in/").collect()
    assert {(r["archive"], r["size_bytes"]) for r in found} == {("mon/export.tar", 3), ("tue/export.tar", 6)}
    landing = archive.land_datasets(spark, f"file://{scratch}/in", f"{scratch}/landing")
    assert [tuple(r) for r in archive.landing_summary(spark, landing).collect()] == [("tip", 2, 3)]
    both = [f"{scratch}/in/{day}/export.tar" for day in ("mon", "tue")]
    assert len({r["archive"] for r in archive.archive_manifest(spark, both).collect()}) == 2
    assert [r["archive"] for r in archive.archive_manifest(spark, both[:1]).collect()] == ["export.tar"]


def test_load_datasets_shards_and_missing(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    _tar(os.path.join(folder, "e.tar"), MEMBERS)
    target = os.path.join(scratch, "landing")
    archive.land_datasets(spark, folder, target)
    with pytest.raises(catalog.MissingDatasetsError, match="user, photos"):
        catalog.load_datasets(spark, target)
    with pytest.raises(ValueError, match="tip"):
        catalog.load_datasets(spark, target, ["business", "tip"], merge_shards=False)
    tables = catalog.load_datasets(spark, target, ["business", "tip"])
    assert tables["tip"].count() == 3
    assert tables["business"].columns == ["business_id", "name", "city", "state", "stars", "review_count"]
    assert sorted(r.name or "" for r in tables["business"].collect()) == ["", "Café"]


def test_catalog_and_missing(spark, scratch):
    root = os.path.join(scratch, "tree")
    for rel in ["a/b/tip.json", "review.2018.json", "user.json.gz", "photos.jsonl", "terms.pdf",
                "x.json/notes.txt", "._tip.json", "Business.json"]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write("{}\n")
    got = sorted((r.dataset, r.path) for r in catalog.dataset_catalog(spark, root).collect())
    assert got == [("Business", "Business.json"), ("photos", "photos.jsonl"), ("review", "review.2018.json"),
                   ("tip", "a/b/tip.json"), ("user", "user.json.gz")]
    files = spark.createDataFrame([("x", "Business.json"), ("x", "photo.json"), ("y", "notes.txt")],
                                  "archive string, member string")
    missing = sorted(tuple(r) for r in catalog.missing_datasets(files).collect())
    assert ("x", "business") in missing and ("x", "photos") in missing
    assert len([m for m in missing if m[0] == "y"]) == 5
    with pytest.raises(catalog.MissingDatasetsError):
        catalog.missing_datasets(files, fail=True)


def test_ingest_versions(spark, scratch):
    lines = spark.createDataFrame(
        [("a", "business.json", 1, '{"business_id":"b1","stars":4.5}'),
         ("a", "business.json", 2, '{"business_id":"b2","stars":"four"}'),
         ("a", "business.json", 3, " "),
         ("a", "user.json", 1, '{"user_id":"u1","review_count":3}'),
         ("a", "notes.txt", 1, "x")],
        "archive string, member string, line_no bigint, line string",
    )
    target = os.path.join(scratch, "stored")
    v1, counts = ingest.ingest_typed_tables(lines, target)
    got = {r.dataset: (r.loaded, r.quarantined, r.blank) for r in counts.collect()}
    assert got["business"] == (1, 1, 1) and got["user"] == (1, 0, 0) and got["tip"] == (0, 0, 0)
    first = sorted(map(tuple, ingest.read_table(spark, target, "business").collect()))
    v2, _ = ingest.ingest_typed_tables(lines, target)
    assert ingest.latest_version(target).endswith(os.path.basename(v2))
    assert sorted(map(tuple, ingest.read_table(spark, target, "business").collect())) == first
    q = spark.read.parquet(f"{v2}/quarantine").collect()
    assert [(r.line_no, r.reason) for r in q] == [(2, "type_mismatch")]


def test_catalog_paths_with_quotes_and_uris(spark, scratch):
    root = os.path.join(scratch, "it's here")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "tip.json"), "w") as fh:
        fh.write("{}\n")
    for given in (root, "file://" + root):
        got = [(r.dataset, r.path, r.size_bytes) for r in catalog.dataset_catalog(spark, given).collect()]
        assert got == [("tip", "a/tip.json", 3)]


def test_reports_from_landed_archive(spark, scratch):
    import json
    from revlens.plans import reports
    # A hand-made export: the golden business-review rows as JSON lines.
    files = {
        "export/business.json": [
            {"business_id": "b1", "name": "Alpha Diner", "city": "Springfield", "state": "IL", "stars": 4.5, "review_count": 10},
            {"business_id": "b2", "name": "Bravo Bar", "city": "Springfield", "state": "MA", "stars": 3.0, "review_count": 5},
            {"business_id": "b3", "name": "Café Charlie and Roastery", "city": "Montréal", "state": "QC", "stars": 3.5, "review_count": 20},
            {"business_id": "b4", "name": "Delta Deli", "city": "montréal", "state": "QC", "stars": 5.0, "review_count": 7},
            {"business_id": "b5", "name": "Echo Eats", "city": None, "state": "NV", "stars": 4.0, "review_count": 2},
            {"business_id": "b6", "name": "Foxtrot Foods", "city": "Reno", "state": "NV"},
            {"business_id": "b7", "name": "Alpha Diner", "city": "Springfield", "state": "IL", "stars": 4.5, "review_count": 1},
        ],
        "export/review.json": [
            {"business_id": "b1", "user_id": "u1", "useful": 9, "stars": 1}, {"business_id": "b1", "user_id": "u1", "useful": 9},
            {"business_id": "b2", "user_id": "u2", "useful": 50, "stars": 5}, {"business_id": "b3", "user_id": "u2", "useful": 12},
            {"business_id": "b3", "user_id": "u3", "useful": None}, {"business_id": "b5", "user_id": "u1", "useful": 3},
            {"business_id": "b6", "user_id": "u1", "useful": 70}, {"business_id": "b9", "user_id": "u1", "useful": 99},
            {"business_id": None, "user_id": "u1", "useful": 98},
        ],
        "export/tip.json": [
            {"business_id": "b1", "user_id": "u1"}, {"business_id": "b1", "user_id": "u1"}, {"business_id": "b2", "user_id": "u1"},
            {"business_id": "b9", "user_id": "u1"}, {"business_id": "b3", "user_id": "u2"}, {"business_id": "b3", "user_id": "u3"},
            {"business_id": "b5", "user_id": "u3"}, {"business_id": "b6", "user_id": "u5"}, {"business_id": "b1", "user_id": "u9"},
            {"business_id": "b1", "user_id": None},
        ],
        "export/user.json": [
            {"user_id": "u1", "review_count": 100, "member_since": "2016-12-31"},
            {"user_id": "u2", "review_count": 7, "member_since": "2017-01-01"},
            {"user_id": "u3", "review_count": 40, "member_since": "2010-06-15 08:30:00"},
            {"user_id": "u4", "review_count": 500, "member_since": "2012-03-01"},
            {"user_id": "u5", "review_count": None, "member_since": "junk"},
        ],
        "export/photos.json": [{"business_id": b} for b in ("b1", "b1", "b7", "b2", "b6", "b9")],
    }
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    members = [(name, "".join(json.dumps(r, ensure_ascii=False) + "\n" for r in rows).encode()) for name, rows in files.items()]
    _tar(os.path.join(folder, "export.tar.gz"), members, "w:gz")
    target = os.path.join(scratch, "landing")
    archive.land_datasets(spark, folder, target)
    out = reports.report_suite_from_landing(spark, target)
    got = {}
    for r in out.collect():
        got.setdefault(r.report, []).append((r.position, json.loads(r.row_json)))
    rows = {k: [v for _, v in sorted(x, key=lambda t: t[0])] for k, x in got.items()}
    assert [list(r.values()) for r in rows["most_useful_reviews"]] == [
        ["Montréal", "Café Charlie and Roastery", 12], ["Springfield", "Alpha Diner", 9],
        ["Springfield", "Alpha Diner", 9], [None, "Echo Eats", 3], ["Montréal", "Café Charlie and Roastery", None]]
    assert [list(r.values()) for r in rows["top_users_by_city"]] == [
        ["Springfield", "u1", 300], ["Montréal", "u3", 40], [None, "u3", 40], ["Montréal", "u2", 7], ["Reno", "u5", None]]
    assert [list(r.values()) for r in rows["top_early_tippers"]] == [["u1", 4], ["u3", 2]]
    assert [list(r.values()) for r in rows["most_reviewed_cities"]] == [
        ["Montréal", 20], ["Springfield", 16], ["montréal", 7], [None, 2], ["Reno", None]]
    assert len(rows["businesses_with_photos"]) == 5


def test_unfinished_ingest_version_is_not_read(spark, scratch):
    lines = spark.createDataFrame([("a", "business.json", 1, '{"business_id":"b1"}')],
                                  "archive string, member string, line_no bigint, line string")
    target = os.path.join(scratch, "stored")
    done, _ = ingest.ingest_typed_tables(lines, target)
    # A later run stopped before its completion marker.
    stopped = os.path.join(target, "version=99999999999999-stopped")
    spark.createDataFrame([("ghost",)], "business_id string").write.parquet(f"{stopped}/tables/business")
    assert ingest.latest_version(target) == done
    assert [r.business_id for r in ingest.read_table(spark, target, "business").collect()] == ["b1"]
