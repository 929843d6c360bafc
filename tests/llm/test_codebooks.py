"""Vector codes against a plain search of every entry, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import codebooks


def plain(points, entries):
    off = ((points[:, None] - entries) ** 2).sum(2)
    return off.argmin(1), off.min(1)


def test_the_search_finds_the_lowest_of_the_nearest():
    rng = np.random.default_rng(1)
    for spread in (2, 5, 400):
        points, entries = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (64, 4))
        for found, right in zip(codebooks.nearest(points, entries), plain(points, entries), strict=True):
            assert (found == right).all()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[50:60] = vectors[0]
    odd = [(1000, None), (1001, []), (1002, [None] + [0.5] * 7), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8), (1005, [0.1] * 4)]
    rows = [(i * 2, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, code string").repartition(3)
    books = codebooks.learn(frame, parts=4, entries=16)
    points = np.floor(vectors.astype(float) * 256).astype(int).reshape(300, 4, 2)
    right = points[:16].transpose(1, 0, 2).copy()
    for _ in range(2):
        for p in range(4):
            near = plain(points[:, p], right[p])[0]
            for e in set(near):
                mine = points[near == e, p]
                right[p, e] = mine.sum(0) // len(mine)
    assert (books == right).all()
    found = {r.vec_id: (list(r.code), r.error) for r in codebooks.encode(frame, books, ["vec_id"]).collect()}
    near = [plain(points[:, p], right[p]) for p in range(4)]
    assert found == {i * 2: ([int(n[i]) for n, _ in near], int(sum(e[i] for _, e in near))) for i in range(300)}


def test_no_usable_vector_and_uneven_parts(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert codebooks.encode(none, codebooks.learn(none), ["vec_id"]).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codebooks.learn(none.withColumn("embedding", F.array(F.lit(0.5))))
