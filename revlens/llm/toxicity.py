"""Toxicity of texts with a bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters the network
as the embedding of the word and the mean embedding of its character triples,
so that new compounds of an insult are recognised. Two gated recurrent layers
read a window in both directions, attention pools their states, and the most
toxic window gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.samples import per_label_sample
from revlens.llm.textcols import Words, text_slices
from revlens.llm.training import Adam, platt, sigmoid

WINDOW, STRIDE, UNITS, EMBED = 32, 16, 8, 8
_WORD_BITS = _TRIPLE_BITS = 14
_BLOCK = 8192
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Inputs:
    """The windows of a slice of texts.

    word, triple, triple_of  hashed distinct words, their character triples,
                             and where each word's triples begin
    windows                  (window, step) -> distinct word; -1 past the end
    text                     the text of each window; every text has one
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, _NO_LETTER)
        hashes, at, code = np.unique(words.shingle_hashes(1), return_index=True, return_inverse=True)
        self.word = (hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
        data = np.concatenate([[32], words.data, [32]]).astype(np.uint32)
        size = words.end[at] - words.start[at]
        self.triple_of = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(words.start[at] - self.triple_of, size)
        triple = data[place] | data[place + 1] << np.uint32(8) | data[place + 2] << np.uint32(16)
        self.triple = (triple * np.uint32(0x9E3779B1) >> np.uint32(32 - _TRIPLE_BITS)).astype(np.int64)
        per_text = np.diff(words.first)
        count = np.maximum(-(-(per_text - (WINDOW - STRIDE)) // STRIDE), 1)
        self.text = np.repeat(np.arange(len(per_text)), count)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        step = (words.first[:-1][self.text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        inside = step < words.first[1:][self.text][:, None]
        self.windows = np.where(inside, np.append(code, -1)[np.minimum(step, len(code))], -1)


@dataclass(frozen=True)
class ToxicityNetwork:
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def features(self, word: np.ndarray, triple: np.ndarray, triple_of: np.ndarray) -> np.ndarray:
        """(word, input); a last row of zeros stands for no word."""
        out = np.zeros((len(word) + 1, 2 * EMBED), np.float32)
        if len(word):
            out[:-1, :EMBED] = self.weights["word"][word]
            size = np.diff(np.append(triple_of, len(triple)))
            out[:-1, EMBED:] = np.add.reduceat(self.weights["triple"][triple], triple_of) / size[:, None]
        return out

    def read(self, inputs: dict[str, np.ndarray], windows: np.ndarray, keep: bool = False):
        """Logits of windows, given every word's input to both directions."""
        n, w = len(windows), self.weights
        states, trace = np.zeros((WINDOW, n, 2 * UNITS), np.float32), []
        for side, d in enumerate(("ahead", "back")):
            h = np.zeros((n, UNITS), np.float32)
            for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                x, u = inputs[d][windows[:, t]], h @ w[f"{d}_state"]
                gates = 1 / (1 + np.exp(-x[:, :2 * UNITS] - u[:, :2 * UNITS]))
                z, r = gates[:, :UNITS], gates[:, UNITS:]
                new = np.tanh(x[:, 2 * UNITS:] + r * u[:, 2 * UNITS:])
                live = windows[:, t, None] >= 0
                if keep:
                    trace.append((side, t, h, z, r, new, u[:, 2 * UNITS:], live))
                h = (new + z * (h - new)) * live
                states[t, :, side * UNITS:(side + 1) * UNITS] = h
        attention = np.where(windows.T >= 0, states @ w["attend"], -30)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnu->nu", attention, states)
        logits = pooled @ w["out"] + w["out_bias"][0]
        return (logits, states, attention, pooled, trace) if keep else logits

    def window_logits(self, x: Inputs) -> np.ndarray:
        features = self.features(x.word, x.triple, x.triple_of)
        inputs = {d: features @ self.weights[f"{d}_input"] + self.weights[f"{d}_bias"] for d in ("ahead", "back")}
        return np.concatenate([self.read(inputs, x.windows[i:i + _BLOCK]) for i in range(0, len(x.windows), _BLOCK)])

    def text_logits(self, x: Inputs) -> np.ndarray:
        """The logit of each text's most toxic window."""
        first = np.searchsorted(x.text, np.arange(x.text[-1] + 1))
        return np.maximum.reduceat(self.window_logits(x), first)

    def gradients(self, x: Inputs, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some windows."""
        w = self.weights
        distinct, windows = np.unique(windows, return_inverse=True)
        windows = windows.reshape(len(labels), WINDOW) - (distinct[0] < 0)
        distinct = np.append(distinct[distinct >= 0], -1)
        used = distinct[:-1]
        ends = np.append(x.triple_of, len(x.triple))
        size = ends[used + 1] - ends[used]
        place = np.arange(size.sum()) + np.repeat(ends[used] - np.cumsum(size) + size, size)
        features = self.features(x.word[used], x.triple[place], np.cumsum(size) - size)
        inputs = {d: features @ w[f"{d}_input"] + w[f"{d}_bias"] for d in ("ahead", "back")}
        logits, states, attention, pooled, trace = self.read(inputs, windows, keep=True)
        d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["out_bias"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * w["out"]
        d_attention = attention * (np.einsum("nu,tnu->tn", d_pooled, states) - (d_pooled * pooled).sum(1))
        g["attend"] = np.einsum("tn,tnu->u", d_attention, states)
        d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * w["attend"]
        d_inputs = {d: np.zeros_like(v) for d, v in inputs.items()}
        carried = np.zeros((len(labels), UNITS), np.float32)
        for i, (side, t, h, z, r, new, u, live) in enumerate(reversed(trace)):
            d = ("ahead", "back")[side]
            if i == WINDOW:
                carried = np.zeros_like(carried)
            dh = (carried + d_states[t, :, side * UNITS:(side + 1) * UNITS]) * live
            d_new = dh * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([dh * (h - new) * z * (1 - z), d_new * u * r * (1 - r)], axis=1)
            d_x = np.concatenate([d_gates, d_new], axis=1)
            d_u = np.concatenate([d_gates, d_new * r], axis=1)
            np.add.at(d_inputs[d], windows[:, t], d_x)
            g[f"{d}_state"] += h.T @ d_u
            carried = dh * z + d_u @ w[f"{d}_state"].T
        d_features = np.zeros_like(features)
        for d, grad in d_inputs.items():
            g[f"{d}_input"], g[f"{d}_bias"] = features.T @ grad, grad.sum(0)
            d_features += grad @ w[f"{d}_input"].T
        np.add.at(g["word"], x.word[used], d_features[:-1, :EMBED])
        np.add.at(g["triple"], x.triple[place], np.repeat(d_features[:-1, EMBED:] / size[:, None], size, axis=0))
        return g


def _odds(buckets: np.ndarray, text: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """How much likelier toxic texts are to use a bucket, as log odds."""
    pairs = np.unique(text * size + buckets)
    toxic = labels[pairs // size] > 0
    used = [np.bincount(pairs[side] % size, minlength=size) for side in (toxic, ~toxic)]
    return np.log((used[0] + 1) / (labels.sum() + 2)) - np.log((used[1] + 1) / (len(labels) - labels.sum() + 2))


def train(texts: list[str], labels: np.ndarray, epochs: int = 10, seed: int = 5) -> ToxicityNetwork | None:
    """A network fitted to labelled texts; every fifth text is held back to
    calibrate the scores. None unless both labels occur in both parts.

    Only some window of a toxic text is toxic, so each round trains on the
    window of every text that the network finds most toxic, and on one other
    window of the clean texts. Embeddings start from the log odds of their
    words and character triples.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    if any(len(np.unique(labels[part])) < 2 for part in (held, used)):
        return None
    x = Inputs(pa.array([texts[i] for i in used], pa.large_string()))
    y = labels[used]

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    net = ToxicityNetwork({
        "word": draw(1 << _WORD_BITS, EMBED), "triple": draw(1 << _TRIPLE_BITS, EMBED),
        **{f"{d}_{k}": v for d in ("ahead", "back") for k, v in (
            ("input", draw(2 * EMBED, 3 * UNITS)), ("bias", np.zeros(3 * UNITS, np.float32)), ("state", draw(UNITS, 3 * UNITS)))},
        "attend": draw(2 * UNITS), "out": draw(2 * UNITS), "out_bias": np.zeros(1, np.float32)})
    window, step = np.nonzero(x.windows >= 0)
    seen, text = x.windows[window, step], x.text[window]
    net.weights["word"][:, 0] = _odds(x.word[seen], text, y, 1 << _WORD_BITS)
    pairs = np.unique(text * len(x.word) + seen)
    size = np.diff(np.append(x.triple_of, len(x.triple)))[pairs % len(x.word)]
    place = np.arange(size.sum()) + np.repeat(x.triple_of[pairs % len(x.word)] - np.cumsum(size) + size, size)
    net.weights["triple"][:, 0] = 2 * _odds(x.triple[place], np.repeat(pairs // len(x.word), size), y, 1 << _TRIPLE_BITS)
    adam = Adam(net.weights, 0.01)
    first = np.searchsorted(x.text, np.arange(len(used) + 1))
    for _ in range(epochs):
        logits = net.window_logits(x)
        top = np.array([a + logits[a:b].argmax() for a, b in zip(first[:-1], first[1:], strict=True)])
        other = rng.integers(first[:-1], first[1:])[y == 0]
        chosen, target = np.concatenate([top, other]), np.concatenate([y, np.zeros(len(other))])
        mixed = rng.permutation(len(chosen))
        for i in range(0, len(mixed), 64):
            some = mixed[i:i + 64]
            adam.step(net.gradients(x, x.windows[chosen[some]], target[some]))
    slope, shift = platt(net.text_logits(Inputs(pa.array([texts[i] for i in held], pa.large_string()))), labels[held])
    return ToxicityNetwork(net.weights, slope, shift)


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 700) -> ToxicityNetwork | None:
    """A network trained on about ``rows_per_label`` documents of each label;
    ``labels`` holds doc_id and toxic (0 or 1)."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    label_of = {r["doc_id"]: r["toxic"] for r in per_label_sample(known, "toxic", rows_per_label)}
    if not label_of:
        return None
    rows = docs.where(F.col("doc_id").isin(list(label_of)) & F.col("text").isNotNull()).select("doc_id", "text").limit(4 * rows_per_label).collect()
    rows.sort()
    return train([r["text"] for r in rows], np.array([label_of[r["doc_id"]] for r in rows], float)) if rows else None


def score(docs: DataFrame, network: ToxicityNetwork | None) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of ``docs``.

    Null and empty texts, and texts without letters, are scored as a window
    without words. Repeated rows are each returned, an empty table gives no
    rows, and other columns play no part. Without a network (nothing to learn
    from) every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part in text_slices(batches, "text", 1 << 20):
            scores = sigmoid(net.text_logits(Inputs(part.column(1))) * net.slope + net.shift) if net else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores.astype(float))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double")
