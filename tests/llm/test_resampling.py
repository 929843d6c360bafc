"""Importance resampling against a plain calculation over all rows, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shoplake.llm import resampling


def plain(rows, target, percent, least, longest):
    """(id, runs, weight, score, rank) of each row."""

    def runs(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        return words, [zlib.crc32(b" ".join(words[i : i + n])) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(b for _, t in rows for b in runs(t)[1]), Counter(b for t in target for b in runs(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    out, fit = {}, []
    for i, text in rows:
        words, found = runs(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= least:
            fit.append((-score, i is None, i or 0, i))
    for rank, (*_, i) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("percent,least,longest", [(10, 20, 1), (50, 1, 2), (100, 0, 3), (0, 5, 1)])
def test_equals_a_plain_calculation(spark, percent, least, longest):
    rng = random.Random(percent)
    text = lambda: " ".join(rng.choice(["Alpha", "beta-7", "é", "x", "İ", "gamma!"]) for _ in range(rng.randint(0, 60)))
    rows = [(i, text()) for i in range(400)] + [(None, text()), (500, None), (501, ""), (502, "!!"), (503, "wörd " * 3000)]
    target = [text().replace("x", "Alpha") for _ in range(20)] + [None]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, score int, row int").repartition(3)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, least, longest=longest)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == plain(rows, target, percent, least, longest)


def test_a_bracket_that_misses_is_widened(spark):
    from pyspark.sql import functions as F

    # Nearly all rows have one score, so any sketch is off by far in rows.
    rows = spark.range(1000).select(F.when(F.col("id") < 3, 9).otherwise(5).cast("long").alias("score"), "id")
    rows = rows.select("score", F.struct((-F.col("score")).alias("score"), "id").alias("place"))
    for count in (1, 3, 4, 500, 1000):
        assert resampling.cutoff(rows, count, 1000, sketch=1e-4)["id"] == count - 1


def test_no_document(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
