import json

from oracle import assert_same
from pyspark.sql import types as T

from revlens import jobs
from revlens.sources import infer

LINES = "archive string, member string, line_no long, line string"


def lines_of(spark, members):
    rows = [("a.tar", member, i, line) for member, lines in members.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES).repartition(3)


def test_fields_match_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same(jobs.infer_typed_datasets(spark, folder), folder, infer.INFER_TYPED_DATASETS_SQL)


def test_types_follow_from_all_values(spark):
    values = {"whole": [1, -2], "wide": [1, 1 << 63], "fraction": [1, 2.5], "both": [1 << 70, 0.5], "mixed": [1, "1"], "flag": [True, False],
              "none": [None, None], "text": ["", None], "object": [{}, {"a": 1}], "list": [[], [1]], "odd": [True, 1], "edge": [-(1 << 63), 2]}
    lines = [json.dumps({k: v[i] for k, v in values.items()}) for i in (0, 1)] + ['  {"exponent": 1e2}\r', '{"cut": ', "[1]", "", " ", '{"a": NaN}']
    table = lines_of(spark, {"x/other.json": lines}).selectExpr("'other' as dataset", "line")
    found = {r["field"]: (r["type"], r["filled"]) for r in infer.inferred_fields(infer.field_kinds(table)).collect()}
    assert found == {
        "whole": ("bigint", 2), "wide": ("decimal", 2), "fraction": ("double", 2), "both": ("double", 2), "mixed": ("string", 2),
        "flag": ("boolean", 2), "none": ("string", 0), "text": ("string", 1), "object": ("struct", 2), "list": ("array", 2),
        "odd": ("string", 2), "edge": ("bigint", 2), "exponent": ("double", 1)}


def test_tables_hold_every_field_and_bad_lines_keep_their_origin(spark):
    wide = 12345678901234567890123
    lines = lines_of(spark, {
        "d/shop.json": [json.dumps({"id": wide, "Name": "A", "name": "b", "at": {"x": 1, "tags": [{"k": 1}, {"k": 2.5, "z": None}]}, "none": {}}),
                        '{"id": 1, "at": {"x": "one"}}', "{broken", '{"id": 2} more'],
        "_shop.json": ['{"id": 9}'], "tip.json": ['{"stars": "four", "text": "t"}', '{"stars": 5}'], "empty.json": ["{}"]})
    tables, aside = infer.load_typed(lines, {"tip": T.StructType([T.StructField("stars", T.LongType())])})
    assert set(tables) == {"shop", "tip"}
    first, second = sorted(tables["shop"].collect(), key=lambda r: -r["id"])
    assert (int(first["id"]), first["Name"], first["name_2"]) == (wide, "A", "b")
    assert first["at"].asDict(True) == {"x": "1", "tags": [{"k": 1.0, "z": None}, {"k": 2.5, "z": None}]}
    assert (int(second["id"]), second["at"]["x"], second["at"]["tags"]) == (1, "one", None)
    assert sorted(r["stars"] or 0 for r in tables["tip"].collect()) == [0, 5]
    assert sorted((r["member"], r["line_no"], r["line"]) for r in aside.collect()) == [("d/shop.json", 3, "{broken"), ("d/shop.json", 4, '{"id": 2} more')]
