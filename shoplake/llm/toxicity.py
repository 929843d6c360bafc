"""Toxicity by a weighted lexicon.

Texts are folded first: case and accents go, look-alike letters of other
scripts and digits standing for letters become the letter they imitate, and
everything else separates words. As a 1 may stand for i or l, both become i. An Aho-Corasick automaton then finds every
entry of the lexicon in one pass over the folded text. Entries are whole words
or word beginnings, with weights learned from labelled documents; exception
phrases take back the weight of the entry they contain. The sum of weights is
divided by a slowly growing function of the text's length, and a logistic curve
fitted on the same labelled documents turns it into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import labelled_sample, map_texts, split_of, table

#: Letters of other scripts by the Latin letter they look like.
LOOKALIKES = {
    "a": "аαɑ", "b": "ьвβ", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һн", "i": "іιı", "j": "ј", "k": "кκ",
    "m": "м", "n": "пη", "o": "оοσ", "p": "рρ", "q": "ԛ", "r": "г", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ν", "w": "ԝω",
    "x": "хχ", "y": "уγ",
}
#: Digits by the letter they stand for inside a word.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
#: Common insults, known before any label is seen.
SEED = ("idiot", "moron", "imbecile", "stupid", "dumbass", "scum", "loser", "pathetic", "worthless", "disgusting", "trash",
        "clown", "bastard", "asshole", "bitch")
#: Harmless phrases around such words.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "take out the trash", "clown fish", "circus clown", "idiot proof",
              "sore loser", "pathetic fallacy")

_SPACE, _TOP = ord(" "), 0x1D800


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the folded letter (0: dropped), and the letter a digit stands for (0: none)."""
    alike = {other: latin for latin, others in LOOKALIKES.items() for other in others}
    letters, digits = np.full(_TOP + 1, _SPACE, np.uint32), np.zeros(_TOP + 1, np.uint32)
    for code in range(_TOP):
        char = chr(code)
        if unicodedata.category(char) in ("Mn", "Cf"):
            letters[code] = 0
            continue
        base = unicodedata.normalize("NFKD", char)[0].lower()[0]
        base = alike.get(base, base).replace("l", "i")
        if base.isalpha():
            letters[code] = ord(base)
        elif base in DIGITS:
            digits[code] = ord(DIGITS[base])
    return letters, digits


def fold(text: str) -> str:
    """``text`` as plain lower-case words between single or repeated spaces, with a space at either end."""
    letters, digits = _tables()
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), _TOP)
    folded = letters[codes]
    if not text.isascii():
        codes, folded = codes[folded != 0], folded[folded != 0]
    stands = digits[codes]
    if stands.any():
        # A digit counts as a letter where its run of letters and digits has a letter.
        digit, letter = stands != 0, folded != _SPACE
        start = np.flatnonzero(np.diff((digit | letter).astype(np.int8), prepend=-1))
        word = np.repeat(np.logical_or.reduceat(letter, start), np.diff(np.append(start, len(letter))))
        folded = np.where(digit & word, stands, folded)
    return " " + folded.astype("<u4").tobytes().decode("utf-32-le") + " "


@dataclass(frozen=True)
class Lexicon:
    """Weights by entry (`` word `` or `` beginning``), and the curve from a normalised sum to a probability."""

    weights: dict[str, float]
    slope: float = 4.0
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found


def with_exceptions(weights: dict[str, float], phrases: tuple[str, ...]) -> dict[str, float]:
    """``weights`` with an entry for each phrase that takes back what its words would add."""
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, weight)
    found.make_automaton()
    inside = {p: sum(w for _, w in found.iter(fold(p))) for p in phrases} if weights else {}
    return weights | {fold(p): -w for p, w in inside.items() if w}


def _sums(texts: list[str], found: ahocorasick.Automaton) -> np.ndarray:
    """Sum of the weights found in each text, over 1 plus the logarithm of its length in hundreds of words."""
    out = np.empty(len(texts))
    for i, text in enumerate(texts):
        folded = fold(text)
        out[i] = sum(w for _, w in found.iter(folded)) / (1 + math.log1p(folded.count(" ") / 100))
    return np.maximum(out, 0)


def learn_weights(sample: DataFrame, longest_stem: int = 8, shortest_stem: int = 4, precision: float = 0.9) -> dict[str, float]:
    """Words and word beginnings that mark documents labelled 1, weighted by their log-odds.

    At least ``precision`` of the documents that hold an entry are labelled 1, exact copies counting once. An entry needs
    more evidence (a likelihood-ratio statistic) than the best of as many entries would show by chance. Entries
    that a shorter one covers are left out.
    """

    def count(batches):
        import pyarrow as pa

        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = set(fold(text or "").split())
                terms = {f" {w} " for w in words}
                for n in range(shortest_stem, longest_stem + 1):
                    terms.update(" " + w[:n] for w in words if len(w) > n)
                seen[int(label == 1)].update(terms)
        terms = list(seen[0] | seen[1])
        if terms:
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms), pa.array([seen[1][t] for t in terms], pa.int64()), pa.array([seen[0][t] for t in terms], pa.int64())],
                names=["term", "bad", "good"])

    sample = sample.dropDuplicates(["text"])
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, good = size.get(1, 0), sum(n for k, n in size.items() if k != 1)
    if not bad or not good:
        return {}
    counts = sample.mapInArrow(count, "term string, bad bigint, good bigint").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    p, q = F.col("bad"), F.col("good")
    share = bad / (bad + good)
    evidence = 2 * (p * F.log(p / ((p + q) * share)) + F.when(q > 0, q * F.log(q / ((p + q) * (1 - share)))).otherwise(0))
    odds = F.log((p + 0.5) / (bad + 1)) - F.log((q + 0.5) / (good + 1))
    by_chance = 2 * math.log(200 * (bad + good)) + 4
    rows = (counts.where(p > 0).withColumns({"evidence": evidence, "odds": odds})
            .where((F.col("evidence") > by_chance) & (p >= precision * (p + q))).collect())
    chosen: dict[str, float] = {}
    for r in sorted(rows, key=lambda r: (len(r["term"].strip()), r["term"])):
        covered = any(r["term"][:n] in chosen for n in range(2, len(r["term"])))
        if not covered:
            chosen[r["term"]] = float(r["odds"])
    top = max(chosen.values(), default=1.0)
    return {t: w / top for t, w in chosen.items()}


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, seed: tuple[str, ...] = SEED,
        exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon learned from ``labels`` (doc_id, toxic) on about ``sample_rows`` labelled documents at most.

    Without labelled documents of both kinds, the seed words and a fixed curve remain.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    weights = {fold(w): 1.0 for w in seed} | learn_weights(sample)
    weights = with_exceptions(weights, exceptions)
    rows = map_texts(sample, "text", ["label"], T.StructType([T.StructField("x", T.DoubleType())]),
                     lambda: lambda texts, a=Lexicon(weights).automaton(): [_sums(texts, a)]).collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["label"] == 1 for r in rows], float)
    if not 0 < y.sum() < len(y):
        return Lexicon(weights)
    # Logistic regression with a weak pull on the slope, by Newton's method; both labels count alike.
    share, a, b = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())), 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        g, h = share * (p - y), share * p * (1 - p)
        step = np.linalg.solve([[(h * x * x).sum() + 0.1, (h * x).sum()], [(h * x).sum(), h.sum() + 0.1]],
                               [(g * x).sum() + 0.1 * a, g.sum() + 0.1 * b])
        a, b = a - step[0], b - step[1]
        if abs(step).max() < 1e-6:
            break
    return Lexicon(weights, float(a), float(b))


def score(docs: DataFrame, lexicon: Lexicon, keep: list[str], into: str = "score") -> DataFrame:
    """``keep`` columns of ``docs`` and, as ``into``, the probability that the whole ``text`` is toxic.

    Null and empty texts, like any text without an entry, get the curve's lowest value. Repeated rows score alike.
    """

    def make():
        found = lexicon.automaton()
        return lambda texts: [1 / (1 + np.exp(-np.clip(lexicon.slope * _sums(texts, found) + lexicon.offset, -30, 30)))]

    return map_texts(docs, "text", keep, T.StructType([T.StructField(into, T.DoubleType())]), make)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from two thirds of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    lexicon = fit(docs, labels.where(split_of(F.col("doc_id"), 3) != 1))
    return score(docs, lexicon, ["doc_id"]).select(
        "doc_id", (split_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
