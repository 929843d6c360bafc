"""Near-duplicate vectors by randomly rotated binary codes.

A vector is scaled to length 1 and rotated at random; the signs of its
coordinates are its code, and a stored factor corrects for what the signs leave
out. From codes and factors alone, the inner product of two vectors is estimated
without bias and with a confidence bound. Only pairs whose bound reaches the
threshold are computed exactly.

Pairs to look at come from several rotations more: blocks of coordinates are
named after their largest coordinate, and vectors near each other get the same
name in at least one of the tables with near certainty. The more vectors there
are, the longer the names and the more tables, so groups of one name stay small
and the certainty stays the same. Within a group, the codes alone rule out most
pairs before any vector is moved. Equal vectors are treated as one throughout,
with their number.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import stored, table
from shoplake.llm.components import components
from shoplake.llm.simhash import forest

#: One in so many pairs at the threshold may differ in all their names.
MISSED = 30_000
#: Standard errors that the confidence bound allows for.
CONFIDENCE = 5.0
#: Vectors of one name that a task compares at once; a larger group is compared by several tasks.
GROUP = 4096


@lru_cache(maxsize=1024)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation of ``dims`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def tops(units: np.ndarray, seed: int) -> np.ndarray:
    """The largest coordinate of each row after a rotation, with its sign."""
    turned = units @ rotation(units.shape[1], seed)
    top = np.abs(turned).argmax(1)
    return 2 * top + (turned[np.arange(len(units)), top] > 0)


def names(units: np.ndarray, joined: int, tables: int) -> np.ndarray:
    """Name of each row in each table: the tops of ``joined`` rotations, as one number."""
    out = np.zeros((len(units), tables), np.int64)
    for t in range(tables):
        for j in range(joined):
            out[:, t] = out[:, t] * (2 * units.shape[1]) + tops(units, 1 + t * joined + j)
    return out


def layout(count: int, dims: int, threshold: float) -> tuple[int, int]:
    """Rotations that make a name, and tables, for ``count`` vectors: groups of a few, and one pair in MISSED missed.

    How often two vectors at the threshold have the same top is measured on made-up pairs.
    """
    joined = max(1, math.ceil(math.log(max(count, 2) / 4) / math.log(2 * dims)))
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(2, 4000, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = threshold * a + math.sqrt(max(0.0, 1 - threshold**2)) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    same = float(np.mean([(tops(a, s) == tops(b, s)).mean() for s in range(1, 9)]))
    chance = min(same, 1 - 1e-9) ** joined
    return joined, max(1, math.ceil(-math.log(MISSED) / math.log(1 - chance)))


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated rows as -1 and 1 over the root of the dimensions, and the correction factors."""
    turned = units @ rotation(units.shape[1], 0)
    signs = np.where(turned > 0, 1, -1) / np.sqrt(units.shape[1])
    return signs, (turned * signs).sum(1)


def bounded_pairs(units: np.ndarray, factors: np.ndarray, signs: np.ndarray, rows: slice, threshold: float) -> np.ndarray:
    """Whether the inner product of ``rows`` with each vector may reach ``threshold``.

    The code of one vector times the other vector, over the correction factor, estimates the product without bias; its
    standard error shrinks with the number of dimensions.
    """
    dims = units.shape[1]
    turned = units[rows] @ rotation(dims, 0)
    estimate = (turned @ signs.T) / factors
    error = np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors**2 / max(1, dims - 1))
    return estimate + CONFIDENCE * error >= threshold


def _usable(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the vectors that can link with others, and these in double precision, scaled to length 1."""
    places, units = [], []
    for i, v in enumerate(vectors.to_pylist()):
        if v and None not in v:
            v = np.array(v, np.float64)
            size = np.abs(v).max()
            if np.isfinite(size) and size > 0:
                v = v / size
                places.append(i)
                units.append(v / np.sqrt(v @ v))
    return np.array(places, np.int64), units


def near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """A row per vector: ``key``, n_links, component_id, kept.

    Vectors link where their cosine is at least ``threshold``. ``n_links`` counts the others linked directly, equal ones
    included, ``component_id`` is the smallest id reachable over links, and ``kept`` marks the rows that have it. Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing. Vectors of different lengths
    never link. Each row comes back once, also where keys repeat; a row without a key counts as a link of others but
    names no component. A pair is missed only if its names differ in every table or its codes in far more bits than usual: about
    one in MISSED of those right at the threshold, and ever fewer above.
    """
    # Rows have numbers of their own, as keys may repeat or be missing.
    rows = vectors.select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"), F.col(column).alias("vector"))
    size = rows.agg(F.count("*").alias("count"), F.max(F.size("vector")).alias("dims")).first()
    joined, tables = layout(size["count"], max(1, size["dims"] or 1), threshold)

    def name(batches):
        for batch in batches:
            places, units = _usable(batch.column("vector"))
            alone = np.setdiff1d(np.arange(batch.num_rows), places)
            if len(alone):
                nothing = [pa.nulls(len(alone), kind) for kind in kinds[2:]]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(alone)) for c in ("id", "key")), *nothing], names=columns)
            for dims in sorted({len(u) for u in units}):
                own = [i for i, u in enumerate(units) if len(u) == dims]
                rows = np.stack([units[i] for i in own])
                found = names(rows, joined, tables)
                signs, factors = codes(rows)
                packed = np.packbits(signs > 0, axis=1)
                at = pa.array(places[own])
                made = [[u.tobytes() for u in rows], [x.tobytes() for x in packed], factors, found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("key").take(at), *map(pa.array, made, kinds[2:])], names=columns)

    columns = ["id", "key", "unit", "code", "factor", "names"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.float64(), pa.list_(pa.int64())]
    members = stored(rows.withColumn("key", F.col("key").cast("long")).mapInArrow(
        name, "id bigint, key bigint, unit binary, code binary, factor double, names array<bigint>"))
    # Equal vectors have one representative that stands for all.
    same = members.where("unit is not null").groupBy("unit")
    distinct = stored(same.agg(F.min("id").alias("id"), F.min("key").alias("key"), F.count("*").alias("copies"), F.first("code").alias("code"),
                               F.first("factor").alias("factor"), F.first("names").alias("names")))

    keys = distinct.select("id", "code", F.octet_length("unit").alias("dims"), F.posexplode("names").alias("table", "name"))
    groups = keys.groupBy("dims", "table", "name").agg(F.count("*").alias("size")).where("size > 1")
    met = keys.join(groups, ["dims", "table", "name"]).withColumn("parts", F.ceil(F.col("size") / GROUP).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    dealt = met.select("id", "code", "table", "own", "low", "high", F.xxhash64("dims", "table", "name", "low", "high").alias("group"))
    near = dealt.repartition("group").sortWithinPartitions("group", "id").mapInArrow(
        lambda batches: (out for rows in _by_group(batches) for out in _plausible(rows, threshold)),
        "id bigint, table int, own int, low int, high int, group bigint")
    dealt = near.join(distinct.drop("key"), "id").repartition("group").sortWithinPartitions("group", "id")

    def compare(batches):
        return (out for rows in _by_group(batches) for out in _compared(rows, threshold))

    found = stored(dealt.mapInArrow(compare, "id bigint, links bigint, root bigint"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    classes = stored(distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "unit", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("key").alias("component_id"))
    classes = classes.join(smallest, "component").select("unit", "n_links", "component_id")
    linked = members.select("key", "unit").join(classes, "unit").select("key", "n_links", "component_id")
    alone = members.where("unit is null").select("key", F.lit(0).cast("long"), "key")
    return linked.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))


def _by_group(batches):
    """The rows of sorted ``batches`` in portions that hold their groups whole."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        group = held.column("group").to_numpy()
        if whole := int(np.searchsorted(group, group[-1])) if len(group) else 0:
            yield held.slice(0, whole)
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield held


def _groups(rows: pa.RecordBatch):
    group = rows.column("group").to_numpy()
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return zip(starts.tolist(), np.append(starts[1:], len(group)).tolist(), strict=True)


def _plausible(rows: pa.RecordBatch, threshold: float):
    """The rows whose code is near enough to another's in their group: each bit differs with the chance of their angle."""
    chosen = np.zeros(rows.num_rows, bool)
    code = rows.column("code")
    for a, b in _groups(rows):
        packed = np.frombuffer(b"".join(code.slice(a, b - a).to_pylist()), np.uint8).reshape(b - a, -1)
        bits = np.unpackbits(packed, axis=1).astype(np.float32)
        chance, width = math.acos(threshold) / math.pi, bits.shape[1]
        most = width * chance + CONFIDENCE * math.sqrt(width * chance * (1 - chance)) + 1
        ones = bits.sum(1)
        for start in range(0, b - a, 1024):
            part = slice(start, start + 1024)
            apart = ones[part, None] + ones - 2 * (bits[part] @ bits.T)
            chosen[a + start : min(b, a + start + 1024)] = (apart <= most).sum(1) > 1
    columns = ["id", "table", "own", "low", "high", "group"]
    yield rows.select(columns).filter(pa.array(chosen))


def _compared(rows: pa.RecordBatch, threshold: float):
    """Links of each vector within its groups, and the smallest id that these connect it with.

    A pair that meets in several tables counts in the first of them only.
    """
    ids, copies, own = (rows.column(c).to_numpy() for c in ("id", "copies", "own"))
    out_id, out_links, out_root = [], [], []
    for a, b in _groups(rows):
        part = rows.slice(a, b - a)
        units = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(b - a, -1)
        keys = part.column("names").flatten().to_numpy().reshape(b - a, -1)
        at, low, high = (part.column(c)[0].as_py() for c in ("table", "low", "high"))
        signs = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(b - a, -1)
        signs = np.where(np.unpackbits(signs, axis=1, count=units.shape[1]), 1, -1) / np.sqrt(units.shape[1])
        factors = part.column("factor").to_numpy()
        links, pairs = np.zeros(b - a, np.int64), []
        for start in range(0, b - a, 512):
            block = slice(start, start + 512)
            i, j = np.nonzero(bounded_pairs(units, factors, signs, block, threshold))
            i += start
            apart = i != j
            if low != high:
                apart &= own[a:b][i] != own[a:b][j]  # pairs within one part are another task's
            i, j = i[apart], j[apart]
            near = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            i, j = i[near], j[near]
            first = ~(keys[i, :at] == keys[j, :at]).any(1)
            i, j = i[first], j[first]
            links += np.bincount(i, copies[a:b][j], b - a).astype(np.int64)
            pairs.append((i, j))
        root = forest(b - a, pairs)
        some = links > 0
        out_id.append(ids[a:b][some])
        out_links.append(links[some])
        out_root.append(ids[a:b][root[some]])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (out_id, out_links, out_root)], names=["id", "links", "root"])


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.95 or more."""
    return near_vectors(table(spark, root, "embeddings"))
