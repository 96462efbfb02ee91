"""Token ids of whole texts, with every distinct word encoded once.

The byte-level tokenizers used here first cut a text at white space, so the ids
of a text are the ids of its words, one after the other. Encoding each distinct word
once and looking up the rest is many times faster than encoding texts.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa

from revlens.llm.textcols import text_bytes

# White space other than space and newline, first bytes of its longer forms,
# and "<", which begins the names of special tokens.
_UNUSUAL = np.zeros(256, bool)
_UNUSUAL[[9, 11, 12, 13, 28, 29, 30, 31, 60, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_ODD_SPACE = re.compile(r"[^\S \n]")
# A stop after a letter always begins a new piece: any ASCII letter, or one of
# the accented letters that UTF-8 writes as 0xC3 and a second byte.
_STOP, _LETTER = np.zeros((2, 256), bool)
_STOP[[33, 44, 46]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _byte_names() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each
    byte: itself where it is printable in Latin-1, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


_BYTE_NAMES = _byte_names()


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file in ``folder`` (TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts with a tokenizer, remembering up to ``keep`` words."""

    def __init__(self, definition: str, keep: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_str(definition), keep
        # What a piece keeps of the space before its word.
        self.lead = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words. The tokenizer takes a run of letters as
        one piece, so plain words go straight to its merges, after the ids of a
        line break before them."""
        groups: dict[str, list[str]] = {" ": [], "\n": [], "": []}
        others = []
        for w in words:
            before = w[0] if w[0] in groups else ""
            (groups[before] if w[len(before):].isalpha() else others).append(w)
        merge, ids, sizes = self.tokenizer.model.tokenize, [], []
        for before, plain in groups.items():
            text = " ".join([w[len(before):] for w in plain])
            if plain and self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
                if not text.replace(" ", "").isalpha():
                    # A letter that becomes a letter and a mark, such as a dotted capital I, parts its word.
                    whole = [w.isalpha() for w in text.split(" ")]
                    others += [w for w, letters in zip(plain, whole, strict=True) if not letters]
                    plain = [w for w, letters in zip(plain, whole, strict=True) if letters]
                    text = " ".join([w for w in text.split(" ") if w.isalpha()])
            head, lead = self._ids(before) if before == "\n" else [], self.lead if before == " " else ""
            for w, piece in zip(plain, text.encode().decode("latin-1").translate(_BYTE_NAMES).split(_BYTE_NAMES[32]), strict=False):
                self.known[w] = len(self.known)
                found = [*head, *[t.id for t in merge(lead + piece)]]
                ids += found
                sizes.append(len(found))
        for w in others:
            self.known[w] = len(self.known)
            found = self._ids(w)
            ids += found
            sizes.append(len(found))
        self.pool = np.concatenate([self.pool, np.array(ids, np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.array(sizes, np.int64))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of a large_string column without nulls: text i has
        ids[offsets[i]:offsets[i + 1]]."""
        raw, offsets = text_bytes(texts)
        unusual = np.concatenate([[0], np.cumsum(_UNUSUAL[raw])])
        whole = {}
        for i in np.flatnonzero(unusual[offsets[1:]] > unusual[offsets[:-1]]).tolist():
            text = texts[i].as_py()
            if _ODD_SPACE.search(text) or any(s in text for s in self.special):
                whole[i] = np.array(self._ids(text), np.uint32)
        space = (raw == 32) | (raw == 10)
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        begins[2:] |= _STOP[raw[2:]] & (_LETTER[raw[1:-1]] | (raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7))
        cuts = np.append(np.flatnonzero(begins), len(raw))
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(raw)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.keep:
            self._forget()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(place < 0)
        if len(unknown):
            new = [distinct[i] for i in unknown.tolist()]
            self._learn(new)
            place[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        row = place[words.indices.to_numpy()]
        sizes = self.bounds[row + 1] - self.bounds[row]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.arange(ends[-1]) + np.repeat(self.bounds[row] - ends[:-1], sizes)]
        bounds = ends[np.searchsorted(cuts[:-1], offsets)]
        if not whole:
            return ids, bounds
        pieces = [whole.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
        return np.concatenate(pieces), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This process's encoder for a tokenizer, kept for its later tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
