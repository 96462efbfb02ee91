import random
import re
from collections import Counter

from revlens.llm import spelling


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected(words, ratio=5):
    """word -> (form, root, n, n_near, form_n), by comparing all pairs."""
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_near_words_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(700)} | {"x" * 300, "x" * 301, "y" + "x" * 300}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long").repartition(3)
    pairs = [(r["word"], r["near"], r["near_n"]) for r in spelling.near_words(table).collect()]
    assert sorted(pairs) == sorted((a, b, len(b)) for a in words for b in words if one_edit_apart(a, b))


def test_variants_lead_to_their_most_frequent_form(spark, documents):
    rng = random.Random(5)
    texts = {1: None, 2: "", 3: "12 3", 4: "Receive " * 350 + "recieve×÷ RECIEVE", 5: "receve " * 30, 6: "recève " * 6, 7: "longest" * 400}
    for i in range(10, 60):
        texts[i] = " ".join("".join(rng.choices("ab", k=7)) for _ in range(40)) + " ÀÉ-aaaaaaa" * (i % 7)
    docs = documents([*texts.items(), (5, texts[5]), (None, "receve")])
    counts = Counter()
    for text in [*texts.values(), texts[5], "receve"]:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    result = found(spelling.spelling_variants(docs))
    assert result == expected(words)
    assert result["recève"][:2] == ("receve", "receive")
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_ties_go_to_the_first_word(spark, documents):
    docs = documents({1: "planet " * 50 + "planes " * 50 + "planez " * 5})
    assert found(spelling.spelling_variants(docs))["planez"] == ("planes", "planes", 5, 2, 50)
