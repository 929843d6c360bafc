"""Choose documents that look like a target collection, by importance resampling.

Word runs are hashed into buckets. How much more often the target has a bucket than
the corpus is that bucket's gain, and the mean gain over a document's runs is its
weight: one look into an array per run. A random amount with a Gumbel distribution,
fixed by the document's id, is added to each weight; the highest sums are then a
weighted sample without replacement.

The corpus is not sorted to find them. A quantile sketch brackets the score at which
the sample ends. Exact counts above and inside the bracket tell whether it holds the
cutoff, and it is widened until it does. Only the bracket is sorted, to find the one
document at the cutoff; all others are compared with that one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import blocks, end_task, limit_batches, map_texts, pieces, stored, table
from shoplake.operators.generate import sorted_positions

#: Buckets that word runs are hashed into.
BUCKETS = 10_000
#: Error of the first quantile sketch, as a share of the rows.
SKETCH = 0.005
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def buckets(text: str, longest: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Words and buckets of the runs of 1 to ``longest`` words of ``text``, block by block.

    Words are letters and digits in ASCII, in lower case, and all characters beyond it.
    """
    before: list[bytes] = []
    for block in blocks(text.encode("utf-8", "replace").translate(_WORDS)):
        words = block.split()
        found = [np.fromiter(map(zlib.crc32, words), np.int64, len(words))]
        if longest > 1:
            joined = before + words
            for n in range(2, longest + 1):
                ends = range(max(n, len(before) + 1), len(joined) + 1)
                found.append(np.fromiter((zlib.crc32(b" ".join(joined[e - n : e])) for e in ends), np.int64, len(ends)))
            before = joined[max(0, len(joined) - longest + 1) :]
        yield len(words), np.concatenate(found) % BUCKETS


def histogram(docs: DataFrame, text: str = "text", longest: int = 1) -> np.ndarray:
    """Number of word runs in each bucket over all texts. Each task counts by itself, and Spark adds the counts up."""
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                for t in part.column("text").to_pylist():
                    for _, found in buckets(t, longest):
                        total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "runs"])
        end_task()

    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(run, "bucket bigint, runs bigint")
    out = np.zeros(BUCKETS, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        out[r["bucket"]] = r["runs"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to its share in the corpus, rounded down."""
    above, below = (target + 1.0) * (corpus.sum() + BUCKETS), (corpus + 1.0) * (target.sum() + BUCKETS)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def luck(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed amount fixed by ``seed`` and ``key``, rounded down."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("long")


def weighed(docs: DataFrame, gain: np.ndarray, text: str = "text", key: str = "doc_id", longest: int = 1, seed: int = 2024) -> DataFrame:
    """(``key``, n_words, n_features, weight, score) of every document."""

    def compute(texts: list[str]) -> list:
        counts = np.zeros((3, len(texts)), np.int64)
        for i, t in enumerate(texts):
            for words, found in buckets(t, longest):
                counts[:, i] += words, len(found), gain[found].sum()
        return [counts[0], counts[1], counts[2] // np.maximum(counts[1], 1)]

    added = T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])
    rows = map_texts(docs.select(key, F.col(text).alias("__words")), "__words", [key], added, lambda: compute)
    return rows.withColumn("score", F.col("weight") + luck(F.col(key), seed))


def cutoff(scores: DataFrame, count: int, total: int, sketch: float = SKETCH) -> tuple | None:
    """The place that the ``count``-th of ``total`` rows has in the order of ``scores`` (score, place): highest score first.

    ``place`` is a struct that orders all rows and begins with the negative score.
    """
    if count < 1:
        return None
    while True:
        share = 1 - count / total
        ends = scores.approxQuantile("score", [max(0.0, share - 2 * sketch), min(1.0, share + 2 * sketch)], sketch)
        above, inside = scores.agg(F.count_if(F.col("score") > ends[1]), F.count_if(F.col("score").between(*ends))).first()
        if above < count <= above + inside:
            break
        sketch *= 2  # at the latest, a bracket from the lowest to the highest score holds every row
    bracket = sorted_positions(scores.where(F.col("score").between(*ends)).select("place"), "place", "position")
    return bracket.where(F.col("position") == count - above - 1).first()["place"]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, text: str = "text", key: str = "doc_id",
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """A row per document: ``key``, n_words, n_features, weight, score and ``rank`` in the sample, null if not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down: those with the highest
    scores, and of equal scores those with smaller keys; rows without a key come last. Of rows that are equal in both,
    any may be drawn. Null and empty texts have no words and weight 0. Other columns don't matter.
    """
    rows = weighed(docs, gains(histogram(docs, text, longest), histogram(target, "text", longest)), text, key, longest, seed)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    place = F.struct((-F.col("score")).alias("score"), F.col(key).isNull().alias("none"), F.col(key).alias("key"), "row")
    fit = F.col("n_words") >= least_words
    total = rows.where(fit).count()
    last = cutoff(rows.where(fit).select("score", place.alias("place")), total * percent // 100, total)
    if last is None:
        return rows.select(key, "n_words", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    end = F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(last, rows.select(place.alias("p")).schema["p"].dataType, strict=True)))
    drawn = sorted_positions(rows.where(fit & (place <= end)).select("row", place.alias("place")), "place", "position")
    ranks = drawn.select("row", (F.col("position") + 1).alias("rank"))
    return rows.join(ranks, "row", "left").select(key, "n_words", "n_features", "weight", "score", F.col("rank").cast("long"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the stored documents, drawn to resemble the benchmark's texts."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
