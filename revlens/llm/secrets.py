"""Secrets in texts: fixed patterns, and a small network for what they miss.

Three patterns find assigned credentials, access keys and long hexadecimal
strings; these findings always stand. Every other token that could be a key
(long, with digits) is scored together with its surroundings by a character
convolutional network, trained on labelled findings. Its scores are calibrated
on findings held back from training, where the threshold is also set so that
the wanted share of true secrets stays above it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textcols import text_bytes, text_slices
from revlens.llm.training import Adam, platt, sigmoid

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_BEFORE, _WINDOW = 24, 72
_TOKEN_BYTE = np.zeros(256, bool)
_TOKEN_BYTE[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of the patterns' findings in code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _token_spans(text: str, taken: list[Span]) -> list[Span]:
    """Other long tokens with a digit that touch no finding."""
    found = [(m.start(), 3, m.end()) for m in TOKEN.finditer(text) if re.search("[0-9]", m[0])]
    return [s for s in found if all(s[2] <= a or b <= s[0] for a, _, b in taken)]


def _window(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate and its surroundings: 1 to 95 for
    printable ASCII, 96 for anything else, 0 beyond the text; over 96 inside
    the candidate."""
    low = max(0, start - _BEFORE)
    code = np.frombuffer(text[low:start - _BEFORE + _WINDOW].encode("utf-32-le"), np.uint32)
    out = np.zeros(_WINDOW, np.uint8)
    at = low - start + _BEFORE
    out[at:at + len(code)] = np.where((code >= 32) & (code < 127), code - 31, 96)
    out[_BEFORE:_BEFORE + end - start] += 97
    return out


def _suspects(texts: pa.Array) -> np.ndarray:
    """Texts that can hold a finding: one with ':' or '=', or with a run of 16
    token characters. All others are plain prose and need no pattern."""
    raw, offsets = text_bytes(texts)
    mark = (raw == 58) | (raw == 61)
    inside = np.concatenate([[0], np.cumsum(~_TOKEN_BYTE[raw])])
    if len(raw) >= 16:
        mark[:len(raw) - 15] |= inside[16:] == inside[:-16]
    before = np.concatenate([[0], np.cumsum(mark)])
    return np.flatnonzero(before[offsets[1:]] > before[offsets[:-1]])


@dataclass(frozen=True)
class SecretNetwork:
    """Character embedding, one convolution, the largest answer per filter and
    a logistic output, with calibration and threshold."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, windows: np.ndarray):
        w = self.weights
        x = w["embed"][windows]
        spread = np.lib.stride_tricks.sliding_window_view(x, 5, axis=1).reshape(len(x), _WINDOW - 4, -1)
        answers = spread @ w["filters"] + w["bias"]
        at = answers.argmax(axis=1)
        top = np.take_along_axis(answers, at[:, None], 1)[:, 0]
        return spread, at, top, np.maximum(top, 0) @ w["out"] + w["out_bias"][0]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that candidates are secrets."""
        return sigmoid(self._forward(windows)[3] * self.slope + self.shift) if len(windows) else np.zeros(0)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        spread, at, top, logits = self._forward(windows)
        d = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_top = d[:, None] * w["out"] * (top > 0)
        chosen = spread[np.arange(len(at))[:, None], at]
        d_embed = np.zeros_like(w["embed"])
        d_chosen = (d_top[:, :, None] * w["filters"].T).reshape(*at.shape, -1, 5)
        for k in range(5):
            np.add.at(d_embed, np.take_along_axis(windows, at + k, 1), d_chosen[..., k])
        return {"embed": d_embed, "filters": np.einsum("nf,nfi->if", d_top, chosen), "bias": d_top.sum(0),
                "out": np.maximum(top, 0).T @ d, "out_bias": d.sum(keepdims=True)}


def train(windows: np.ndarray, labels: np.ndarray, recall: float = 0.99, epochs: int = 12, seed: int = 7) -> SecretNetwork | None:
    """A network fitted to labelled candidates. Every fourth candidate is held
    back for calibration and for the threshold, the highest one that keeps
    ``recall`` of the held-back secrets. None unless both labels occur often
    enough to be held back."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[::4], np.setdiff1d(order, order[::4])
    if any(len(np.unique(labels[part])) < 2 for part in (held, used)):
        return None

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    net = SecretNetwork({"embed": draw(194, 8) * 4, "filters": draw(40, 24), "bias": np.zeros(24, np.float32),
                         "out": draw(24), "out_bias": np.zeros(1, np.float32)})
    adam = Adam(net.weights)
    for _ in range(epochs):
        mixed = rng.permutation(used)
        for i in range(0, len(mixed), 64):
            adam.step(net._gradients(windows[mixed[i:i + 64]], labels[mixed[i:i + 64]]))
    slope, shift = platt(net._forward(windows[held])[3], labels[held])
    fitted = SecretNetwork(net.weights, slope, shift)
    threshold = float(np.quantile(fitted.scores(windows[held[labels[held] > 0]]), 1 - recall, method="lower"))
    return SecretNetwork(net.weights, slope, shift, threshold)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """window, label for candidates whose nature is known: findings of the
    patterns are secrets; ordinary long words and plain numbers are not. Label 1 rows come from
    every document, label 0 rows are all numbers and a word or two of each
    suspect document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            windows, labels = [], []
            for i in _suspects(part.column(1)).tolist():
                text = part.column(1)[i].as_py()
                for start, kind, end in pattern_spans(text):
                    start = ASSIGN.match(text, start).start(2) if kind == 0 else start
                    windows.append(_window(text, start, end).tobytes())
                    labels.append(1)
                words = islice(re.finditer(r"[^\W\d]{8,}", text), 2)
                for m in chain(words, re.finditer(r"(?<![\w-])[0-9]{8,}(?![\w-])", text)):
                    windows.append(_window(text, m.start(), m.end()).tobytes())
                    labels.append(0)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.int32())], names=["window", "label"])

    return _texts(docs).mapInArrow(run, "window binary, label int")


def fit(findings: DataFrame, rows_per_label: int = 2000, recall: float = 0.99) -> SecretNetwork | None:
    """A network trained on at most ``rows_per_label`` findings of each label,
    the first by a hash of their window."""
    rows = []
    for label in (0, 1):
        rows += findings.where(F.col("label") == label).distinct().orderBy(F.xxhash64("window"), "window").limit(rows_per_label).collect()
    if not rows:
        return None
    return train(np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, _WINDOW),
                 np.array([r["label"] for r in rows], np.float32), recall)


def _all_spans(texts: pa.Array, network: SecretNetwork | None) -> dict[int, list[Span]]:
    found, windows, places = {}, [], []
    for i in _suspects(texts).tolist():
        text = texts[i].as_py()
        found[i] = pattern_spans(text)
        if network:
            for span in _token_spans(text, found[i]):
                places.append((i, span))
                windows.append(_window(text, span[0], span[2]))
    if windows:
        for (i, span), score in zip(places, network.scores(np.stack(windows)), strict=True):
            if score >= network.threshold:
                found[i] = sorted([*found[i], span])
    return found


def scan(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """doc_id and ``found``, the findings in each text: structs of kind
    (assign, access, hex or model), start and end in code points, ordered by
    start and then kind.

    Null and empty texts have none. Every row is returned, repeated ones too;
    an empty table gives no rows and other columns play no part. Without a
    network only the patterns count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = _all_spans(part.column(1), shared.value)
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found.get(i, ())] for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], names=["doc_id", "found"])

    return _texts(docs).mapInArrow(run, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def redact(docs: DataFrame, network: SecretNetwork | None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; all rows
    and columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, changed, done = batch.schema.get_field_index("text"), {}, 0
            for part in text_slices(iter([batch]), "text"):
                for i, spans in _all_spans(part.column(at), shared.value).items():
                    text, clean, last = part.column(at)[i].as_py(), [], 0
                    for a, _, b in spans:
                        if a >= last:
                            clean += [text[last:a], mark]
                        last = max(last, b)
                    if spans:
                        changed[done + i] = "".join([*clean, text[last:]])
                done += part.num_rows
            if changed:
                texts = batch.column(at).to_pylist()
                for i, text in changed.items():
                    texts[i] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)
