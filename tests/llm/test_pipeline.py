import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_of(spark, scratch, documents, benchmark):
    for name, rows, columns in (("documents", documents, COLUMNS), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_each_stage_removes_only_what_it_looks_for(spark, scratch):
    rng = random.Random(9)

    def prose(n):
        return " ".join("".join(rng.choices(["tha", "ing", "ed", "ou", "st"], k=3)) for _ in range(n))

    texts = {i: prose(60) for i in range(60)}
    item = prose(30)
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # Made up for the test.
    texts |= {100: texts[1], 101: "Thanks!", 102: "A.", 103: None, 104: "", 105: "1234 !?", 106: f"{prose(40)} {item}",
              107: f"{prose(40)} token = {key} {prose(5)}", 108: "漢字仮名" * 80}
    rows = [(i, t, "aa" if i < 60 else None, None if i % 7 == 0 else f"s{i % 3}", None) for i, t in texts.items()]
    folder = folder_of(spark, scratch, rows + [rows[2]], [(1, item), (2, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = docs.collect()
    ids = {name: sorted(r["doc_id"] for r in found) for name, found in kept.items() if name != "packing"}
    assert ids["language"] == sorted([*range(60), 2, 100, 101, 102, 106, 107])
    assert ids["near_copies"] == sorted({*range(60), 101, 102, 106, 107})
    assert ids["benchmark_leaks"] == ids["secrets"] == sorted({*range(60), 101, 102, 107})
    clean = {r["doc_id"]: r["text"] for r in kept["secrets"]}
    assert key not in clean[107] and all(clean[i] == texts[i] for i in clean if i != 107)
    assert {r["doc_id"] for r in kept["packing"]} == set(clean)


def test_empty_tables_give_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, folder_of(spark, scratch, [], [])).count() == 0
