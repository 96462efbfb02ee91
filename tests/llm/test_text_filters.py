import random

import numpy as np

from revlens.llm import decontaminate, language, secrets

# Invented words of three made-up languages.
SYLLABLES = {"aa": ["tha", "ing", "ed", "ou"], "bb": ["sch", "ung", "ie", "tz"], "cc": ["ció", "ñas", "que", "rr"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages(spark, documents):
    rng = random.Random(1)
    langs = {i: "abc"[i % 3] * 2 for i in range(240)}
    docs = documents({i: words(rng, lang, 30) for i, lang in langs.items()}, lang=langs.get)
    filters = language.fit(docs.where("doc_id < 120"))
    odd = documents([(None, None), (500, ""), (501, "123 !?"), (502, "漢"), (503, words(rng, "bb", 20000))])
    found = {r["doc_id"]: r for r in language.identify(docs.where("doc_id >= 120").unionByName(odd), filters).collect()}
    assert all(found[i]["lang_pred"] == langs[i] for i in range(120, 240))
    assert [found[i]["lang_pred"] for i in (None, 500, 501, 503)] == ["und", "und", "und", "bb"]
    assert found[502]["lang_pred"] in SYLLABLES and all(0 <= r["score"] <= 1 for r in found.values())
    # Too short to be judged, against a whole paragraph in no learned language.
    short = documents({600 + i: t for i, t in enumerate(["Thanks!", "Danke", "Bonjour", "Merci !", "漢字", "A."])} | {650: "xkqz wvjk " * 30})
    kept = language.in_known_language(docs.unionByName(odd).unionByName(short), filters)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*range(240), 502, 503, *range(600, 606)}
    assert language.fit(docs.where("lang is null")) is None
    assert language.identify(docs.limit(0), None).count() == 0


def test_benchmark_items_are_found_with_their_place(spark, documents):
    rng = random.Random(2)
    items = {i: words(rng, "aa", 20 + i) for i in range(12)}
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, "too short")], "item_id long, text string")
    filler = {i: words(rng, "aa", 200) for i in range(40)}
    texts = dict(filler)
    for i in range(10):
        texts[i] = f"{filler[i]} {items[i].upper()} {filler[i + 1]}"
    edited = items[11].split()
    edited[-1] = "changed"
    texts[20] = f"{filler[20]}\n{' '.join(edited)}"
    texts |= {90: None, 91: "", 92: items[3]}
    docs = documents(texts)
    for chunk in (8 << 20, 900):
        found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.leaks(docs, benchmark, chunk_bytes=chunk).collect()}
        assert set(found) == {*((i, i) for i in range(10)), (20, 11), (92, 3)}
        assert all(found[i, i]["start_word"] == 200 and found[i, i]["end_word"] == 220 + i for i in range(10))
        assert 0.8 <= found[20, 11]["similarity"] < 1
    clean = decontaminate.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {*range(10, 20), *range(21, 40), 90, 91}
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_secrets(spark, documents):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    key = "".join(rng.choices("0123456789abcdef", k=40))
    texts = {1: f'é token = "{key}" end', 2: "AKIA" + "Z9" * 8, 3: "password: short", 4: "secret=abc", 5: None, 6: "",
             7: "plain prose without anything", 8: "AKIA123", 9: "PassWD='q_1.2+3/4=' and api-key : x", 10: key * 3}
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in secrets.scan(documents(texts), None).collect()}
    assert found == {1: [("assign", 2, 51), ("hex", 11, 51)], 2: [("access", 0, 20)], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [],
                     9: [("assign", 0, 18)], 10: [("hex", 0, 120)]}
    many = {i: f"{words(rng, 'aa', 40)} = {'token=' if i % 2 else ''}{''.join(rng.choices('0123456789abcdef', k=32)) if i % 2 else ''} {words(rng, 'aa', 9)} 12345678"
            for i in range(400)}
    network = secrets.fit(secrets.labelled_findings(documents(many)))
    like = "".join(rng.choices("0123456789ABCDEF", k=8)) + key[:20]
    extra = secrets.scan(documents({1: f"here token -> {like} end", 2: "number 1234567812345678 end"}), network).collect()
    assert all(s["kind"] == "model" for r in extra for s in r["found"])
    assert not [r for r in extra if r["doc_id"] == 2 and r["found"]]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(documents(texts), network).collect()}
    assert clean[1] == 'é [SECRET]" end' and clean[7] == texts[7] and clean[5] is None


def test_threshold_keeps_secrets_that_look_like_other_words():
    # Made-up tokens: of those in capitals only three in ten count as secrets.
    rng = random.Random(6)
    windows, labels = [], []
    for i in range(1600):
        token = "".join(rng.choices("QWXZ" if i % 2 else "0123456789abcdef", k=24))
        windows.append(secrets._window(f"value {token} end", 6, 30))
        labels.append(float(rng.random() < 0.3 if i % 2 else 1))
    windows, labels = np.stack(windows), np.array(labels, np.float32)
    network = secrets.train(windows, labels)
    assert (network.scores(windows[labels > 0]) >= network.threshold).mean() >= 0.97


def test_texts_too_short_to_judge_stay(spark, documents):
    rng = random.Random(1)
    docs = documents({i: words(rng, "aa", 30) for i in range(40)}, lang=lambda i: "aa")
    short = documents({50: "A.", 51: " b ", 52: "1.", 53: "", 54: None, 55: "zzzz qqqq xxxx"})
    assert {r["doc_id"] for r in language.in_known_language(short, language.fit(docs)).collect()} == {50, 51}
