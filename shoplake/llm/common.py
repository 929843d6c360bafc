"""What the corpus operators share: tables in the shared folder, Arrow batches in bounded pieces, training splits."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import run_dir

#: Bytes of text that one piece of a batch holds at most, unless a single text is longer.
PIECE_BYTES = 1 << 20
#: Bytes of a batch that Spark hands to Python, unless the session sets its own limit. Spark counts only rows by itself.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def named(*columns: str) -> list[Column]:
    """The columns of these names, whatever characters they hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in columns]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps neither recompute it nor depend on
    the executors that made it."""
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose ``column`` holds about ``limit`` bytes; a longer text gets its own piece."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


_kept: dict[Hashable, Any] = {}
_used: set[Hashable] = set()


def kept(name: Hashable, load: Callable[[], Any]) -> Any:
    """What ``load`` returned first in this Python worker, kept for its next tasks until one does not ask for it."""
    _used.add(name)
    if name not in _kept:
        _kept[name] = load()
    return _kept[name]


def end_task() -> None:
    """Drop what the task did not ask for and return freed memory to the system: workers wait for further tasks, and
    those of earlier stages would otherwise hold their largest size while other workers run."""
    for name in _kept.keys() - _used:
        del _kept[name]
    _used.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def limit_batches(spark: SparkSession) -> None:
    """Bound the bytes of the batches that Python gets, unless the session already does."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))


def blocks(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``data`` in blocks of about ``size`` bytes that end at white space, so that no word is cut."""
    start = 0
    while start < len(data):
        end = _SPACE.search(data, start + size)
        stop = end.start() if end else len(data)
        yield data[start:stop]
        start = stop


def map_texts(
    df: DataFrame, column: str, keep: list[str], added: T.StructType, make: Callable[[], Callable[[list[str]], list]]
) -> DataFrame:
    """``keep`` columns of ``df`` as they are, followed by ``added`` columns computed from the text ``column``.

    ``make`` runs once per task and returns the function that turns a list of
    texts (null as the empty text) into one list or array per added column.
    The session's limit on the bytes of a batch is set where it is unset.
    """
    limit_batches(df.sparkSession)
    # Within the task columns go by their numbers, since their own names may hold characters that only Spark's SQL can quote.
    own = df.select(*(c.alias(f"_{i}") for i, c in enumerate(named(*keep))), F.col(column).alias("__text"))
    schema = T.StructType(own.schema.fields[:-1] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for piece in pieces(batch, "__text"):
                texts = [t or "" for t in piece.column("__text").to_pylist()]
                new = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[: len(keep)], *(_typed(x, f) for x, f in zip(new, added, strict=True))],
                    names=schema.names,
                )
        end_task()

    return own.mapInArrow(run, schema).toDF(*keep, *added.names)


_ARROW = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
          "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
          "array<float>": pa.list_(pa.float32())}


def _typed(values: list | pa.Array, field: T.StructField) -> pa.Array:
    kind = _ARROW[field.dataType.simpleString()]
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def split_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_rows(docs: DataFrame, rows: int) -> DataFrame:
    """The rows of ``docs`` (doc_id, label, and more) that have a label, or about ``rows`` of them, chosen by a hash of their ids.

    Rows with equal ids are chosen together, but never more than twice ``rows`` in all.
    """
    known = docs.where(F.col("label").isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < F.lit(int(share * 2**32))).limit(2 * rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents at most, chosen by a hash of their ids.

    The choice is made on the ids alone, so texts of other documents are not moved. Rows without a label are left out, and
    so are ids whose labels disagree.
    """
    known = labels.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = labelled_rows(known.select("doc_id", F.col("label").cast("int").alias("label")), rows)
    # twice ``rows`` pairs of numbers at most, whatever the size of the corpus
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
