"""Vector codes: each part of a vector is replaced by the number of the nearest entry in that part's codebook.

The nearest entry is found by equal-average search. Entries are sorted by the sum of
their components. For two vectors of n components, the squared difference of their
sums is at most n times their squared distance. So the search starts at the entries
whose sums are closest to the part's own and moves outwards, and ends once the
squared gap over n exceeds the best distance found: no entry beyond can be nearer.
All vectors of a batch search side by side, and those that are done drop out.

Codebooks are learned in rounds over all vectors. Tasks return only sums and counts
per entry, which Spark adds up, so what reaches the driver is as large as the
codebooks, whatever the number of vectors. All arithmetic is on whole numbers, so
results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import end_task, limit_batches, stored, table

#: Steps into which a component's unit is divided.
SCALE = 256
#: Largest component; beyond it, sums of squares could pass 64 bits.
LARGEST = 1 << 16


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry nearest to each point, the lower of equally near ones, and the squared distance."""
    order = np.argsort(entries.sum(1), kind="stable")
    book, sums, own, width = entries[order], entries.sum(1)[order], points.sum(1), points.shape[1]
    best, chosen = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(entries))
    up = np.searchsorted(sums, own)
    searching = [(np.arange(len(points)), up, 1), (np.arange(len(points)), up - 1, -1)]
    while searching:
        further = []
        for rows, at, step in searching:
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            # This side's search ends where the gap alone rules an entry out; equally near ones still count.
            open_ = (sums[at] - own[rows]) ** 2 <= best[rows].astype(float) * width * (1 + 1e-9)
            rows, at = rows[open_], at[open_]
            if len(rows):
                off = points[rows] - book[at]
                far, number = (off * off).sum(1), order[at]
                better = (far < best[rows]) | ((far == best[rows]) & (number < chosen[rows]))
                best[rows[better]], chosen[rows[better]] = far[better], number[better]
                further.append((rows, at + step, step))
        searching = further
    return chosen, best


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Components of equally long vectors as whole numbers of steps, rounded down; a row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1)


def _usable(vectors: DataFrame, key: str, column: str, parts: int) -> DataFrame:
    """Rows whose vector has only finite components and is as long as that of the first row."""
    v = F.col(column)
    finite = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(v) > 0)
    rows = vectors.where(finite)
    first = rows.select(F.size(v).alias("n"), F.col(key).alias("id")).orderBy(F.col("id").asc_nulls_last(), "n").first()
    if first and first["n"] % parts:
        raise ValueError(f"vectors of {first['n']} components can't be cut into {parts} equal parts")
    return rows.where(F.size(v) == (first["n"] if first else 0))


def learn(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", parts: int = 16, entries: int = 64,
          rounds: int = 2) -> np.ndarray:
    """Codebooks of all ``parts``: an array (part, entry, component) of whole numbers.

    Each starts as that part of the ``entries`` vectors with the smallest keys, or of all if there are fewer. In every
    round an entry becomes the mean of the parts nearest to it, rounded down; an entry that none is nearest to stays.
    """
    limit_batches(vectors.sparkSession)
    rows = _usable(vectors, key, column, parts)
    first = rows.select(F.col(key).alias("id"), F.col(column).alias("v")).orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.floor(SCALE * np.array([r["v"] for r in first], np.float64)).astype(np.int64)
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(rows.select(F.col(column).alias("v")), books)
    return books


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all vectors."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _checked(whole_numbers(batch.column("v"))).reshape(batch.num_rows, parts, width)
                for p in range(parts):
                    chosen, _ = nearest(points[:, p], books[p])
                    np.add.at(total[p], chosen, np.append(points[:, p], np.ones((len(points), 1), np.int64), axis=1))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])
        end_task()

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows.mapInArrow(sums, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[row["cell"]] = row["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def _checked(points: np.ndarray) -> np.ndarray:
    if len(points) and np.abs(points).max() > LARGEST * SCALE:
        raise ValueError(f"components beyond {LARGEST} can't be coded")
    return points


def encode(vectors: DataFrame, books: np.ndarray, keep: list[str], key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``keep`` columns of ``vectors`` with ``code``, the entry of each part as one byte, and ``error``.

    ``error`` is the squared distance between the vector and what its code stands for, in steps. Vectors that are null,
    empty, hold null or non-finite components or are not as long as the codebooks' have no code and are left out.
    """
    limit_batches(vectors.sparkSession)
    parts, _, width = books.shape
    rows = _usable(vectors, key, column, parts).where(F.size(column) == parts * width).select(*keep, F.col(column).alias("__v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _checked(whole_numbers(batch.column("__v"))).reshape(batch.num_rows, parts, width)
                found = [nearest(points[:, p], books[p]) for p in range(parts)]
                codes = np.stack([c for c, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))],
                    names=[*keep, "code", "error"])
        end_task()

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(run, ", ".join([*kinds, "code binary", "error bigint"]))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all stored embeddings, their errors, alone and summed by label, and a digest of the codebooks."""
    vectors = table(spark, root, "embeddings")
    books = learn(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(vectors, books, ["vec_id", "label"]))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
