"""Quality of a text by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
encoded from how often each kind of character follows each other kind in it
(letters, capitals, digits, marks, separators and so on) and from how far
compression shrinks it. A gated attention network, learned from the labels, weighs
the passages against each other; the weighted mean of their encodings gives the
document's score. The whole text counts, however long it is.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import labelled_sample, map_texts, split_of, table

#: Bytes of text in a passage.
PASSAGE = 1024
#: Kinds of characters; a byte that is in none of the sets is a letter outside ASCII.
KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOUBCDFGHJKLMNPQRSTVWXYZ", "0123456789", " \t", "\n\r\v\f", ".,;:", "!?", "|",
         "$%&#*@^~", "()[]{}<>", "'\"`-", "/\\_+="]
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _chars in enumerate(KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
_N = len(KINDS) + 1
FEATURES = _N * _N + 2


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, a row each, and the first passage of each text. An empty text has one passage."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    padded = b"".join(r.ljust(n * PASSAGE, b"\0") for r, n in zip(raw, counts.tolist(), strict=True))
    data = np.frombuffer(padded, np.uint8).reshape(-1, PASSAGE)
    kind = _KIND[data]
    row = np.arange(len(data), dtype=np.int32)[:, None] * (_N * _N + 1)
    pair = kind[:, :-1].astype(np.int32) * _N + kind[:, 1:]
    pair = np.where(data[:, 1:] != 0, pair, _N * _N) + row  # padding goes to a count of its own
    hist = np.bincount(pair.ravel(), minlength=len(pair) * (_N * _N + 1)).reshape(len(pair), -1)[:, :-1]
    filled = hist.sum(1, keepdims=True)
    out = np.zeros((len(pair), FEATURES), np.float32)
    out[:, :-2] = np.sqrt(hist / np.maximum(filled, 1))
    out[:, -2] = filled[:, 0] / PASSAGE
    # Passages that repeat themselves shrink more.
    whole = memoryview(padded)
    packed = [len(zlib.compress(whole[i : i + PASSAGE], 1)) for i in range(0, len(padded), PASSAGE)]
    out[:, -1] = np.array(packed) / (filled[:, 0] + 32)
    return out, first


@dataclass
class AttentionModel:
    """Weights of the passage encoder, of the gated attention and of the classifier on top."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["attend"]
        a = np.exp(a - np.maximum.reduceat(a, first)[bag])
        a /= np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(h * a[:, None], first, axis=0)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out0"], -30, 30)))
        return {"x": x, "bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}


def train(x: np.ndarray, first: np.ndarray, y: np.ndarray, hidden: int = 24, gate: int = 12, epochs: int = 250,
          rate: float = 0.01, decay: float = 1e-3, seed: int = 7) -> AttentionModel:
    """Fit by full-batch Adam on the mean log loss, with weight decay."""
    rng = np.random.default_rng(seed)
    w = {"encode": rng.normal(0, 1, (x.shape[1], hidden)) / np.sqrt(x.shape[1]), "encode0": np.zeros(hidden),
         "tanh": rng.normal(0, 0.3, (hidden, gate)), "gate": rng.normal(0, 0.3, (hidden, gate)),
         "attend": rng.normal(0, 0.3, gate), "out": rng.normal(0, 0.3, hidden), "out0": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    model = AttentionModel(x.mean(0), x.std(0) + 0.02, w)
    m, v = {k: np.zeros_like(q) for k, q in w.items()}, {k: np.zeros_like(q) for k, q in w.items()}
    for step in range(1, epochs + 1):
        f = model.forward(x, first)
        e = ((f["p"] - y) / len(y)).astype(np.float32)
        dz = e[:, None] * w["out"]
        dh = dz[f["bag"]] * f["a"][:, None]
        da = (dz[f["bag"]] * f["h"]).sum(1)
        da = f["a"] * (da - np.add.reduceat(f["a"] * da, first)[f["bag"]])
        dt, dg = np.outer(da, w["attend"]) * f["g"] * (1 - f["t"] ** 2), np.outer(da, w["attend"]) * f["t"] * f["g"] * (1 - f["g"])
        dh = (dh + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        grad = {"encode": f["x"].T @ dh, "encode0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ da, "out": f["z"].T @ e, "out0": e.sum(keepdims=True)}
        for k, g in grad.items():
            g = g + decay * w[k]
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            w[k] -= (rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> AttentionModel:
    """A model learned from ``labels`` (doc_id, quality) on about ``sample_rows`` labelled documents at most, with all their passages.

    Without labelled documents of both kinds, every text scores one half.
    """

    def make():
        def compute(texts: list[str]) -> list:
            x, first = passages(texts)
            return [[bag.tobytes() for bag in np.split(x, first[1:])]]

        return compute

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows = map_texts(sample, "text", ["doc_id", "label"], T.StructType([T.StructField("x", T.BinaryType())]), make).collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    y = np.array([r["label"] == 1 for r in rows], np.float32)
    if not 0 < y.sum() < len(y):
        return train(np.zeros((1, FEATURES), np.float32), np.zeros(1, int), np.array([0.5]), epochs=0)
    bags = [np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]])
    return train(np.concatenate(bags), first, y)


def score(docs: DataFrame, model: AttentionModel, keep: list[str], into: str = "score") -> DataFrame:
    """``keep`` columns of ``docs`` and, as ``into``, the probability that the whole ``text`` is of good quality.

    Null and empty texts count as one empty passage. Repeated rows score alike.
    """

    def compute(texts: list[str]) -> list:
        x, first = passages(texts)
        return [model.forward(x, first)["p"].astype(np.float64)]

    return map_texts(docs, "text", keep, T.StructType([T.StructField(into, T.DoubleType())]), lambda: compute)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model learned from four fifths of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = fit(docs, labels.where(split_of(F.col("doc_id"), 5) != 0))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", (split_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
