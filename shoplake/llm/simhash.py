"""Near-duplicate documents by SimHash and BK-trees.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Fingerprints at most a few bits apart link their
documents. To find them, fingerprints are dealt into shards so that any two
that are near meet in at least one: the bits are cut into blocks, and of five
blocks, three differing bits leave two untouched, so each pair of blocks makes
a shard key. The task that has a shard keeps its fingerprints in a BK-tree,
whose children are keyed by their distance from the parent, and follows only
the edges within the radius. What a task finds leaves it as a spanning forest,
never as all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import map_texts, stored, table
from shoplake.llm.components import components

#: Fingerprints that one task compares at once; a shard with more is searched by several tasks.
SHARD = 20_000


def fingerprint(text: str, width: int = 3) -> int:
    """SimHash of the text's shingles of ``width`` words, repeats included; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", count)
    total = np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], width: int = 3) -> DataFrame:
    """``keep`` columns of ``docs`` and ``simhash``, the fingerprint of ``text`` as a signed 64-bit number."""

    def compute(texts: list[str]) -> list:
        return [np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, "text", keep, T.StructType([T.StructField("simhash", T.LongType())]), lambda: compute)


class BKForest:
    """BK-trees of several shards, built and searched level by level with whole arrays.

    ``shard`` and ``prints`` are parallel arrays sorted by shard; the first fingerprint of a shard is its tree's root.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints, n = prints, len(prints)
        self.root = np.searchsorted(shard, shard, side="left")
        parent, edge, at = np.full(n, -1), np.zeros(n, np.int64), self.root.copy()
        waiting = np.flatnonzero(at != np.arange(n))
        while len(waiting):
            apart = np.bitwise_count(prints[waiting] ^ prints[at[waiting]]).astype(np.int64)
            slot = at[waiting] * 65 + apart
            _, first, slot = np.unique(slot, return_index=True, return_inverse=True)
            child = waiting[first]  # the first to come to a free slot becomes the child there
            parent[child], edge[child] = at[child], apart[first]
            at[waiting] = child[slot]
            waiting = np.delete(waiting, first)
        slots = parent * 65 + edge
        self.order = np.argsort(slots, kind="stable")
        self.slots = slots[self.order]

    def within(self, radius: int, queries: np.ndarray, most: int = 1 << 21):
        """Pairs (query, node) at most ``radius`` bits apart, in portions; ``most`` bounds the pairs compared at once."""
        stack = [(queries[i : i + 4096], self.root[queries[i : i + 4096]]) for i in range(0, len(queries), 4096)]
        while stack:
            q, node = stack.pop()
            if len(q) > most:
                stack += [(q[most:], node[most:]), (q[:most], node[:most])]
                continue
            apart = np.bitwise_count(self.prints[q] ^ self.prints[node]).astype(np.int64)
            near = (apart <= radius) & (q != node)
            if near.any():
                yield q[near], node[near]
            low = np.searchsorted(self.slots, node * 65 + np.maximum(apart - radius, 0))
            size = np.searchsorted(self.slots, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            if total := int(size.sum()):
                offset = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
                stack.append((np.repeat(q, size), self.order[np.repeat(low, size) + offset]))


def forest(n: int, pairs) -> np.ndarray:
    """For each of ``n`` items the smallest item that portions of ``pairs`` connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(ra[apart], rb[apart]), np.minimum(ra[apart], rb[apart]))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints at most ``radius`` bits apart, directly or over others.

    ``prints`` has a row per distinct fingerprint: id, simhash. With more than about a billion of them, more ``blocks``
    keep the shards small.
    """
    cuts = np.linspace(0, 64, blocks + 1).round().astype(int)
    masks = [sum(((1 << int(cuts[i + 1] - cuts[i])) - 1) << int(cuts[i]) for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*(F.struct(F.lit(i).alias("block"), F.col("simhash").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed))))
    rows = prints.select("id", "simhash", shards.alias("shard")).select("id", "simhash", "shard.*")
    size = rows.groupBy("block", "value").agg(F.count("*").alias("size")).where("size > 1")
    # A shard beyond the bound is split into parts, and each pair of parts is searched by a task of its own.
    parts = F.ceil(F.col("size") / SHARD).cast("int")
    rows = rows.join(size, ["block", "value"]).withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.withColumn("other", other).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    shard = F.xxhash64("block", "value", "low", "high")

    def search(batches):
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        rows = pa.Table.from_batches(got)
        key, ids, prints = (rows.column(c).to_numpy() for c in ("key", "id", "simhash"))
        order = np.lexsort((ids, key))
        key, ids, prints = key[order], ids[order], prints[order].view(np.uint64)
        root = forest(len(ids), BKForest(key, prints).within(radius, np.arange(len(ids))))
        linked = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    dealt = rows.select(shard.alias("key"), "id", "simhash").repartition("key")
    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, keep: list[str], key: str = "doc_id", width: int = 3, radius: int = 3) -> DataFrame:
    """``keep`` columns of ``docs`` with ``simhash`` and ``component_id``, the smallest id of the document's group.

    Groups are closed under links: documents whose fingerprints differ in at most ``radius`` bits belong together. Texts
    without words, null ones too, have fingerprint 0 and link like any other. Ids are whole numbers; rows without one get
    the group of their fingerprint, or none if no row near them has an id.
    """
    prints = stored(fingerprints(docs, list(dict.fromkeys([key, *keep])), width))
    distinct = stored(prints.groupBy("simhash").agg(F.min(key).alias("id")))
    groups = components(near_links(distinct.where("id is not null"), radius))
    found = distinct.join(groups, F.col("id") == F.col("node"), "left").select("simhash", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "simhash").select(*keep, "simhash", "component_id")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document id of its group."""
    found = near_duplicates(table(spark, root, "documents"), ["doc_id"])
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
