"""Removal of passages that documents repeat from earlier ones.

A window is a run of consecutive words. Looking up every window of the wanted
length in the whole corpus would move many times the text, so short windows go
first: what does not repeat at one length can't repeat at twice that length. Only
windows whose halves both repeat are extended, level after level, until the
wanted length is reached or no candidates survive. At the first level a single
short window stands for each longer one that holds it, the one with the smallest
hash; equal passages choose alike.

Texts are stored once in compressed pieces of bounded size. From each piece, a
level sends the hashes of its candidates to the task that counts that range of
hashes, each hash once however often the piece has it, and gets back one flag for
each. So a window that stands in every document is no heavier than another. At the
last level the smallest document id travels along and decides who keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import blocks, end_task, limit_batches, pieces, stored, table

#: Bytes of text in a piece, unless a single text is longer, and bytes of text whose windows one task counts together.
PIECE, COUNTED = 2 << 20, 32 << 20
#: Words of the longest window that the first level looks up.
FIRST = 8
#: Stands for a missing document id, which is later than any other.
NO_ID = np.iinfo(np.int64).max
_ODD = np.uint64(0x9E3779B97F4A7C15)


def steps(length: int) -> list[int]:
    """Window lengths of the levels: each is twice the one before, or one less, and the last is ``length``."""
    found = [length]
    while found[0] > FIRST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The values ``by`` places further on, and zeros where there are none."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in this order."""
    mixed = (left ^ (left >> np.uint64(32))) * _ODD + right
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Piece:
    """The windows of some texts, from level to level."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int):
        self.ids, self.texts, self.steps = ids, texts, steps(length)
        parts = [[np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in map(bytes.split, blocks(t))]
                 for t in texts]
        self.sizes = np.array([sum(map(len, p)) for p in parts], np.int64)
        hashes = np.concatenate([h for p in parts for h in p] or [np.zeros(0, np.uint64)])
        ends = np.cumsum(self.sizes)
        self.room = np.repeat(ends, self.sizes) - np.arange(len(hashes))  # words from here to the end of the text
        self.names = hashes
        for i in range(1, self.steps[0]):
            self.names = _joined(self.names, _ahead(hashes, i))
        self.tested, self.depth = self.room >= self.steps[0], 0
        if len(self.steps) > 1:
            # The place of the smallest hash among the short windows of each longer one.
            self.chosen, least = np.arange(len(hashes)), self.names
            for i in range(1, self.steps[1] - self.steps[0] + 1):
                other = _ahead(self.names, i)
                lower = (other < least) & (self.room >= self.steps[1])
                self.chosen, least = np.where(lower, np.arange(len(hashes)) + i, self.chosen), np.where(lower, other, least)
            self.tested = np.zeros(len(hashes), bool)
            self.tested[self.chosen[self.room >= self.steps[1]]] = True

    def last(self) -> bool:
        return self.depth == len(self.steps) - 1

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of this level's candidates in ascending order, where each candidate's stands, and their numbers."""
        return np.unique(self.names[self.tested], return_inverse=True, return_counts=True)

    def owners(self) -> np.ndarray:
        """Document id of each candidate."""
        return np.repeat(self.ids, self.sizes)[self.tested]

    def extend(self, elsewhere: np.ndarray) -> None:
        """Go on to the next level with the candidates that repeat: ``elsewhere`` has a flag for each of ``keys``."""
        _, place, count = self.keys()
        hit = np.zeros(len(self.names), bool)
        hit[self.tested] = (elsewhere | (count > 1))[place]
        self.depth += 1
        gap = self.steps[self.depth] - self.steps[self.depth - 1]
        both = hit[self.chosen] if self.depth == 1 else hit & _ahead(hit, gap)
        self.names = _joined(self.names, _ahead(self.names, gap))
        self.tested = both & (self.room >= self.steps[self.depth])

    def covered(self, earlier: np.ndarray) -> np.ndarray:
        """Whether each word stands in a window that an earlier document has; ``earlier`` has a flag for each of ``keys``."""
        keys, place, _ = self.keys()
        starts = np.zeros(len(self.names) + 1, np.int64)
        at = np.flatnonzero(self.tested)[earlier[place] | (self.owners() > _least(place, self.owners(), len(keys))[place])]
        starts[at] += 1
        starts[at + self.steps[-1]] -= 1  # no window starts twice, but one may end where another starts
        return np.cumsum(starts)[:-1] > 0


def _least(place: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Smallest of the ``values`` at each place."""
    found = np.full(count, NO_ID)
    np.minimum.at(found, place, values)
    return found


def _packed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """All texts in compressed pieces: (piece, ids, sizes, texts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, "text", PIECE):
                texts = [t.encode("utf-8", "replace") for t in part.column("text").to_pylist()]
                packed = zstandard.compress(b"".join(texts), 3)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                    names=["piece", "ids", "sizes", "texts"])
                number += 1
        end_task()

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "piece bigint, ids array<bigint>, sizes array<bigint>, texts binary")


def _opened(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, list, Piece, np.ndarray]]:
    """Number and ids of each stored piece, and the piece at its present level with the flags found there."""
    for batch in batches:
        for row in batch.select(["piece", "ids", "sizes", "texts", "flags"]).to_pylist():
            data, texts, at = zstandard.decompress(row["texts"]), [], 0
            for size in row["sizes"]:
                texts.append(data[at : at + size])
                at += size
            piece = Piece(np.array([NO_ID if i is None else i for i in row["ids"]], np.int64), texts, length)
            found: dict[int, list[bytes]] = {}
            for flag in row["flags"] or ():
                found.setdefault(flag["depth"], []).append(flag["flags"])
            for depth in sorted(found):
                flags = np.frombuffer(b"".join(found[depth]), bool)
                if not piece.last():
                    piece.extend(flags)
            yield row["piece"], row["ids"], piece, flags if found else np.zeros(0, bool)


def _asked(rows: DataFrame, length: int, bits: int) -> DataFrame:
    """(piece, part, keys, owners): the candidates of each piece, by the range of hashes they fall in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, piece, _ in _opened(batches, length):
            keys, place, _ = piece.keys()
            edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
            edges = [0, *edges, len(keys)]
            # The part's number stands for the first bits; 32 more are enough where a chance match only costs a further look.
            sent = keys if piece.last() else ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
            owners = _least(place, piece.owners(), len(keys)) if piece.last() else np.zeros(0, np.int64)
            parts = [p for p in range(1 << bits) if edges[p] < edges[p + 1]]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(parts)), pa.array(parts, pa.int32()),
                     *(pa.array([x[edges[p] : edges[p + 1]].tobytes() for p in parts], pa.binary()) for x in (sent, owners))],
                    names=["piece", "part", "keys", "owners"])
        end_task()

    return rows.mapInArrow(run, "piece bigint, part int, keys binary, owners binary")


def _counted(table: pa.Table) -> pa.Table:
    """For each hash of a part whether another piece has it too, or at the last level whether a smaller id does."""
    blobs, owners = table.column("keys").to_pylist(), b"".join(table.column("owners").to_pylist())
    size = 8 if owners else 4
    keys = np.frombuffer(b"".join(blobs), np.uint64 if owners else np.uint32)
    if owners:
        _, place = np.unique(keys, return_inverse=True)
        ids = np.frombuffer(owners, np.int64)
        flags = ids > _least(place, ids, len(keys))[place]
    else:
        order = np.sort(keys)
        again = np.append(order[1:][order[1:] == order[:-1]], np.uint32(0))
        flags = again[np.minimum(np.searchsorted(again[:-1], keys), len(again) - 1)] == keys
    ends = np.cumsum([len(b) // size for b in blobs])
    found = [f.tobytes() for f in np.split(flags, ends[:-1])]
    return pa.table({"piece": table.column("piece"), "part": table.column("part"), "flags": pa.array(found, pa.binary())})


def without_repeats(docs: DataFrame, length: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """A row per document: ``key``, n_words, n_removed and ``kept``, its words but those that repeat, joined by spaces.

    A word goes if it stands in a run of ``length`` words that also starts in a document with a smaller key. Runs are
    judged on the texts as given, so what is removed from one document still counts against others. Words are parted by
    ASCII white space. Null and empty texts have no words. Rows without a key are later than all others and, like rows
    with equal keys, take nothing from each other. Other columns don't matter.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = stored(_packed(docs, text, key))
    size = texts.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(least, -(-size // COUNTED)).bit_length()
    found = spark.createDataFrame([], "piece bigint, depth int, part int, flags binary")

    def with_flags() -> DataFrame:
        flags = found.groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("depth", "part", "flags"))).alias("flags"))
        return texts.join(flags.hint("shuffle_hash"), "piece", "left")

    for depth in range(len(steps(length))):
        rows = with_flags() if depth else texts.withColumn("flags", F.lit(None).cast("array<struct<depth:int,flags:binary>>"))
        counted = _asked(rows, length, bits).groupBy("part").applyInArrow(_counted, "piece bigint, part int, flags binary")
        found = found.union(stored(counted.select("piece", F.lit(depth).alias("depth"), "part", "flags")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, piece, flags in _opened(batches, length):
            gone = piece.covered(flags) if piece.last() else np.zeros(len(piece.names), bool)
            keep, at, kept = ~gone, 0, []
            for t in piece.texts:
                left = []
                for words in map(bytes.split, blocks(t)):
                    left.append(b" ".join(compress(words, keep[at : at + len(words)].tolist())))
                    at += len(words)
                kept.append(b" ".join(filter(None, left)).decode())
            removed = np.diff(np.append(0, np.append(0, np.cumsum(gone))[np.cumsum(piece.sizes)]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(piece.sizes), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=[key, "n_words", "n_removed", "kept"])
        end_task()

    return with_flags().mapInArrow(run, f"`{key}` bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of 13 words that earlier ones have, as a digest of what is left."""
    return without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
