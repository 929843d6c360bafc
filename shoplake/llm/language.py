"""Language of each word by a linear-chain conditional random field.

Every word of a text has a language; neighbours mostly share one, and
code-switched text changes it now and then. A word speaks for a language by its
beginning and end, by the letter groups in it and by being in the learned
lexicon; learned transitions say how likely the language changes from one word
to the next. Forward-backward passes over the whole text give each word's
probabilities, and their sum over the text decides the document's language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import labelled_rows, map_texts, split_of, table

#: Features are hashed to this many weights per language.
BUCKETS = 1 << 16
#: Features of a word besides its letter groups: the word, three beginnings and three ends.
FIXED = 7
#: Words whose scores a task remembers at most.
REMEMBERED = 300_000
UNDETERMINED = "und"
_OTHER = re.compile(r"[^\w\n]|[\d_]")


@dataclass
class Features:
    """Hashed features of some words; 0 stands for none.

    ``fixed`` has a row per word: the word, its beginnings and ends of one to three letters. ``groups`` has the groups of
    three letters at every place of all words, one after another, each word followed by a 0; ``start`` is where they begin.
    """

    fixed: np.ndarray
    groups: np.ndarray
    start: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, however many letters it has."""
        return weights[self.fixed].sum(1) + np.add.reduceat(weights[self.groups], self.start, axis=0)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature the sum of ``values`` (one per word) over its places."""
        sizes = np.diff(np.append(self.start, len(self.groups)))
        return np.bincount(self.fixed.ravel(), np.repeat(values, FIXED), BUCKETS) + np.bincount(self.groups, np.repeat(values, sizes), BUCKETS)


def features(words: list[str]) -> Features:
    """Features of ``words``. Only letters count, whatever their case."""
    text = _OTHER.sub("", "\n".join(words).lower()) + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    stop = np.flatnonzero(codes == 10)
    start = np.append(0, stop[:-1] + 1)
    size, codes = stop - start, np.append(codes, np.zeros(2, np.uint32)).astype(np.uint64)
    ahead = [np.where(size > i, codes[start + i], 0) for i in range(3)]
    behind = [np.where(size > i, codes[np.maximum(stop - 1 - i, 0)], 0) for i in range(3)]
    place = np.arange(stop[-1] + 1) - np.repeat(start, size + 1)
    whole = np.add.reduceat(codes[:-2] * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) ** np.uint64(3), start)
    none = np.uint64(0)

    def hashed(kind: int, x: np.ndarray, y: np.ndarray | np.uint64, z: np.ndarray | np.uint64, there: np.ndarray) -> np.ndarray:
        mixed = (x + y * np.uint64(1 << 21) + z * np.uint64(1 << 42) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return np.where(there, 1 + (mixed >> np.uint64(40)) % np.uint64(BUCKETS - 1), 0).astype(np.int64)

    edges = [(side[0], side[1] if n > 1 else none, side[2] if n > 2 else none, size >= n) for side in (ahead, behind) for n in (1, 2, 3)]
    fixed = [hashed(0, whole, none, none, size >= 1), *(hashed(kind, *edge) for kind, edge in enumerate(edges, 1))]
    groups = hashed(FIXED, codes[:-2], codes[1:-1], codes[2:], np.repeat(size, size + 1) - place >= 3)
    return Features(np.stack(fixed, 1), groups, start)


@dataclass
class Tagger:
    """Weights by feature and language (feature 0 is always 0), and transition scores from one language to another."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None}

    def emissions(self, words: list[str]) -> np.ndarray:
        """Scores of each word for each language; those of words seen before are remembered, up to a limit."""
        fresh = [w for w in set(words) if w not in self.known]
        if self.scores is None or len(self.known) + len(fresh) > REMEMBERED:
            self.known, self.scores, fresh = {}, np.zeros((0, len(self.languages)), np.float32), list(set(words))
        if fresh:
            self.known.update(zip(fresh, range(len(self.scores), len(self.scores) + len(fresh)), strict=True))
            new = np.concatenate([features(fresh[i : i + 20_000]).scores(self.weights) for i in range(0, len(fresh), 20_000)])
            self.scores = np.concatenate([self.scores, new])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]


def forward(local: np.ndarray, sizes: np.ndarray, move: np.ndarray, block: int = 64) -> np.ndarray:
    """Forward probabilities at each word of texts of ``sizes`` words, up to a factor per word.

    Long texts don't take long turns: all blocks of all texts first work out at once how they turn any start into an
    end, these are chained along each text, and then all blocks fill in their words from the start they now know.
    """
    kinds, blocks = len(move), -(-sizes // block)
    text = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    size = np.minimum(block, sizes[text] - nth * block)
    order = np.argsort(-size, kind="stable")
    start, opens = ((np.cumsum(sizes) - sizes)[text] + nth * block)[order], (nth == 0)[order]
    active = np.searchsorted(-size[order], -np.arange(1, block + 1), side="right")
    turn = np.tile(np.eye(kinds, dtype=local.dtype), (len(text), 1, 1))
    for t in range(block):
        k = active[t]
        new = (turn[:k].reshape(-1, kinds) @ move).reshape(-1, kinds, kinds)
        if t == 0:
            new[opens[:k]] = turn[:k][opens[:k]]
        new *= local[start[:k] + t][:, None, :]
        turn[:k] = new / new.max((1, 2), keepdims=True)
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    at, head = np.ones((len(text), kinds), local.dtype), np.cumsum(blocks) - blocks
    longest = np.argsort(-blocks, kind="stable")
    now = np.ones((len(sizes), kinds), local.dtype)
    for n in range(int(blocks.max(initial=0))):
        longest = longest[: np.count_nonzero(blocks[longest] > n)]
        here = place[head[longest] + n]
        at[here] = now[longest]
        new = np.einsum("ij,ijk->ik", now[longest], turn[here])
        now[longest] = new / new.sum(1, keepdims=True)
    out = np.empty_like(local)
    for t in range(block):
        k = active[t]
        new = at[:k] @ move
        if t == 0:
            new[opens[:k]] = at[:k][opens[:k]]
        new *= local[start[:k] + t]
        at[:k] = out[start[:k] + t] = new / new.sum(1, keepdims=True)
    return out


def marginals(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each language at each word, for texts of ``sizes`` words that stand one after another."""
    local = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30)).astype(np.float64)
    move = np.exp(np.maximum(moves - moves.max(), -30)).astype(np.float64)
    back = forward(local[::-1], sizes[::-1], move.T)[::-1]
    found = forward(local, sizes, move) * back / local
    return found / found.sum(1, keepdims=True)


def forward_backward(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For learning: marginals at each word, and the expected number of moves from each language to each other.

    All texts advance together, one word a step; the longest come first, so those still running are a prefix.
    """
    order = np.argsort(-sizes, kind="stable")
    start, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    steps = int(size[0]) if len(size) else 0
    running = np.searchsorted(-size, -np.arange(1, steps + 1), side="right")
    local, move = np.exp(scores - scores.max(1, keepdims=True)), np.exp(moves - moves.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    expected = np.zeros(moves.shape)
    for t in range(steps):
        at = start[: running[t]] + t
        a = local[at] if t == 0 else (ahead[at - 1] @ move) * local[at]
        ahead[at] = a / a.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        at = start[: running[t + 1]] + t
        coming = local[at + 1] * back[at + 1]
        b = coming @ move.T
        back[at] = b / b.sum(1, keepdims=True)
        pair = ahead[at][:, :, None] * move * coming[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
    found = ahead * back
    return found / found.sum(1, keepdims=True), expected


def train(runs: list[tuple[list[str], int]], languages: list[str], length: int = 200, epochs: int = 25, rate: float = 0.3,
          seed: int = 3) -> Tagger:
    """Fit on runs of words of one language each.

    The runs are cut into stretches of forty words on average and strung together in random order, so that transitions
    are learned from text that switches. AdaGrad climbs the likelihood of the known languages, with a weak decay.
    """
    rng, stretches = np.random.default_rng(seed), []
    for words, language in runs:
        at = 0
        while at < len(words):
            n = int(rng.geometric(1 / 40))
            stretches.append((words[at : at + n], language))
            at += n
    rng.shuffle(stretches)
    words = [w for s, _ in stretches for w in s]
    truth = np.repeat([y for _, y in stretches], [len(s) for s, _ in stretches]).astype(int)
    model = Tagger(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    if not words:
        return model
    distinct, index = np.unique(np.array(words, dtype=object), return_inverse=True)
    used = features(distinct.tolist())
    sizes = np.diff(np.append(np.arange(0, len(words), length), len(words)))
    inner = np.ones(len(words) - 1, bool)
    inner[np.cumsum(sizes)[:-1] - 1] = False
    moved = np.zeros(model.moves.shape)
    np.add.at(moved, (truth[:-1][inner], truth[1:][inner]), 1)
    known = np.zeros((len(words), len(languages)), np.float32)
    known[np.arange(len(words)), truth] = 1
    g2, m2 = np.full_like(model.weights, 1e-3), np.full(model.moves.shape, 1e-3)
    for _ in range(epochs):
        found, expected = forward_backward(used.scores(model.weights)[index], sizes, model.moves)
        word = np.stack([np.bincount(index, (known - found)[:, k], len(distinct)) for k in range(len(languages))], 1)
        grad = np.stack([used.sums(word[:, k]) for k in range(len(languages))], 1)
        grad = grad - 0.02 * model.weights
        grad[0] = 0
        g2 += grad**2
        model.weights += (rate * grad / np.sqrt(g2)).astype(np.float32)
        step = moved - expected
        m2 += step**2
        model.moves += (rate * step / np.sqrt(m2)).astype(np.float32)
    return model


def fit(docs: DataFrame, sample_rows: int = 800) -> Tagger:
    """A tagger learned from the ``lang`` column and the whole texts of about ``sample_rows`` documents at most."""
    languages = [r["lang"] for r in docs.where("lang is not null").select("lang").distinct().orderBy("lang").collect()]
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(None).cast("int")
    rows = labelled_rows(docs.select("doc_id", "text", place.alias("label")), sample_rows).collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"] or ""))
    return train([((r["text"] or "").split(), r["label"]) for r in rows], languages)


def identify(docs: DataFrame, model: Tagger, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with the language of the whole ``text``, its probability and the number of switches.

    ``lang_pred`` is the language with the largest share of the text's words, each weighed by its letters, and ``score``
    that share. A switch is a word whose likeliest language is not that of the word before it. Texts without a letter,
    null ones too, are ``und`` with score 0, as is every text where no language was learned.
    """
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("switches", T.LongType())])

    def compute(texts: list[str]) -> list:
        split = [t.split() for t in texts]
        words = [w for ws in split for w in ws]
        sizes = np.array([len(ws) for ws in split])
        names, share, switches = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        if words and model.languages:
            scores = model.emissions(words)
            found = marginals(scores, sizes[sizes > 0], model.moves)
            text = np.repeat(np.arange(len(texts)), sizes)
            letters = np.fromiter((len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words), np.int64, len(words))
            total = np.stack([np.bincount(text, letters * p, len(texts)) for p in found.T], 1)
            lettered = np.bincount(text, letters, len(texts)) > 0
            names[lettered] = np.array(model.languages, object)[total.argmax(1)][lettered]
            share[lettered] = (total.max(1) / np.maximum(total.sum(1), 1e-9))[lettered]
            best = found.argmax(1)
            switches = np.bincount(text[1:], (best[1:] != best[:-1]) & (text[1:] == text[:-1]), len(texts)).astype(np.int64)
        return [names.tolist(), share, switches]

    return map_texts(docs, "text", keep, schema, lambda: compute)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a tagger learned from three quarters of those whose language is known."""
    docs = table(spark, root, "documents")
    model = fit(docs.where(split_of(F.col("doc_id"), 4) != 2))
    return identify(docs, model, ["doc_id"]).select("doc_id", (split_of(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "switches")
