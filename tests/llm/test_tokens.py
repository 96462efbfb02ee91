import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revlens.llm import packing, tokenfile
from revlens.llm.tokens import WordEncoder, tokenizer_json

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n a  b \n", "don't stop. É! × «a».", "\ttab a b", "<|endoftext|> x", "漢字 かな 😀.", "İ Σ ß", "a1b2 33,4!!"]


@cache
def plain_tokenizer(name):
    return Tokenizer.from_str(tokenizer_json(name))


def ids_of(name, text, end):
    return [*plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", NAMES)
def test_words_give_the_ids_of_whole_texts(name):
    rng = random.Random(6)
    texts = [t or "" for t in ODD] + ["".join(rng.choices(" \n.,!abAÉ×»'1_\t…", k=rng.randrange(40))) for _ in range(1500)]
    coder, plain = WordEncoder(tokenizer_json(name), keep=50), Tokenizer.from_str(tokenizer_json(name))
    for part in (texts[:700], texts[700:]):
        ids, offsets = coder.encode(pa.array(part, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == [
            plain.encode(t, add_special_tokens=False).ids for t in part]


@pytest.mark.parametrize("name", NAMES)
def test_new_words_rarely_need_the_whole_tokenizer(name, monkeypatch):
    # Invented words. A dotted capital I becomes a letter and a mark in lower case.
    words = ["".join(chr(97 + (k * p + p) % 26) for p in (3, 7, 11, 17)) + "abcdefghij"[k % 10] for k in range(200)]
    text = "\n".join(words) + " in İzmir\nand İstanbul"
    coder, whole = WordEncoder(tokenizer_json(name)), []
    encode = coder._ids
    monkeypatch.setattr(coder, "_ids", lambda part: whole.append(part) or encode(part))
    assert coder.encode(pa.array([text], pa.large_string()))[0].tolist() == encode(text)
    assert len(whole) <= 5


def test_packed_sequences_hold_every_token_once(spark, documents):
    rng = random.Random(7)
    texts = dict(enumerate(ODD)) | {i: " ".join(rng.choices(["one", "two", "three."], k=rng.randrange(1, 900))) for i in range(20, 90)}
    docs = documents(texts, source=lambda i: None if i < 20 else "big" if i % 3 else "small")
    for shares in (None, {"big": 0.5, "small": 0.5}):
        rows = sorted((r["sequence_id"] * 128 + r["offset"], r) for r in packing.pack(
            docs, tokenizer_json(NAMES[0]), length=128, shares=shares).collect())
        at, seen = 0, {i: 0 for i in texts}
        for place, r in rows:
            assert place == at and r["offset"] + r["length"] <= 128
            at += r["length"]
            seen[r["doc_id"]] += r["length"]
            ids = ids_of(NAMES[0], texts[r["doc_id"]], 0)
            assert r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes())
        assert seen == {i: len(ids_of(NAMES[0], t, 0)) for i, t in texts.items()}
        if shares:
            early = [r for place, r in rows if place < 4096]
            assert abs(sum(r["length"] for r in early if r["source"] == "small") - 2048) <= 128
    assert packing.pack(docs.limit(0), tokenizer_json(NAMES[0])).count() == 0


def test_the_smallest_of_many_sources_holds_its_target(spark, documents):
    docs = documents({i: "one two three four " * (30 if i % 100 else 10) for i in range(1200)}, source=lambda i: f"s{i % 100}")
    tokenizer = tokenizer_json(NAMES[0])
    rows = packing.pack(docs, tokenizer, length=1024, shares={"s0": 0.25, "s1": 0.25}).where("sequence_id < 1").collect()
    held = {s: sum(r["length"] for r in rows if r["source"] == s) for s in ("s0", "s1")}
    assert sum(r["length"] for r in rows) == 1024 and all(abs(n - 256) <= 64 for n in held.values())
    # Without targets every source keeps its own proportion: here one token in a hundred.
    rows = packing.pack(docs, tokenizer, length=1024).where("sequence_id < 20").collect()
    held = {s: sum(r["length"] for r in rows if r["source"] == s) for s in ("s1", "s50", "s99")}
    assert all(abs(n - 206) <= 64 for n in held.values())


def test_token_files_round_trip(spark, documents, scratch):
    texts = dict(enumerate(ODD)) | {i: f"text number {i} " * i for i in range(20, 60)}
    docs = documents([*texts.items(), (30, "again"), (None, "no id")]).repartition(5)
    tokenfile.write_tokens(docs, f"{scratch}/files", tokenizer_json(NAMES[1]), end_id=1)
    rows = sorted((r["start"], r) for r in tokenfile.token_index(spark, f"{scratch}/files").collect())
    assert [r["doc_id"] for _, r in rows] == [None, *sorted([*texts, 30])]
    at = 0
    for start, r in rows:
        assert start == at
        at += r["n_tokens"]
        if r["doc_id"] not in (None, 30):
            assert r["ids_crc32"] == zlib.crc32(np.array(ids_of(NAMES[1], texts[r["doc_id"]], 1), "<u4").tobytes())
    one = tokenfile.read_documents(spark, f"{scratch}/files", [41]).collect()
    assert [(r["doc_id"], r["ids"]) for r in one] == [(41, ids_of(NAMES[1], texts[41], 1))]
    tokenfile.write_tokens(docs.limit(0), f"{scratch}/none", tokenizer_json(NAMES[1]), end_id=1)
    assert tokenfile.token_index(spark, f"{scratch}/none").count() == 0
