"""Document fingerprints by content-defined chunking.

A gear hash rolls over the text's bytes and ends chunks where it hits a mask: a
strict one while the chunk is short, a loose one once it is longer than normal,
so that sizes stay close together. As only nearby bytes decide, text that is
inserted, moved or cut changes the chunks around the edit and no others. A
fingerprint lists the digests of a text's distinct chunks with their lengths;
how much of one text another contains is the share of its length in chunks that
both have.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, table

#: Bytes of the shortest, normal and longest chunk.
SHORTEST, NORMAL, LONGEST = 8, 32, 160
#: One in so many positions passes the strict mask, and the loose one.
STRICT, LOOSE = 64, 8
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """``data`` split into its content-defined chunks."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):  # after these steps each value covers the last 32 bytes
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    top = h >> np.uint32(20)
    passed = np.flatnonzero(top % np.uint32(LOOSE) == 0)
    ends, strict = (passed + 1).tolist(), (top[passed] % np.uint32(STRICT) == 0).tolist()
    out, start, size = [], 0, len(data)
    for end, both in zip(ends, strict, strict=True):
        while end - start > LONGEST:
            out.append(data[start : start + LONGEST])
            start += LONGEST
        if end - start >= (SHORTEST if both else NORMAL):
            out.append(data[start:end])
            start = end
    while start < size:
        out.append(data[start : start + LONGEST])
        start += LONGEST
    return out


def digests(text: str) -> dict[int, int]:
    """Length in bytes by digest of the text's distinct chunks, in the text's order."""
    return {xxhash.xxh3_64_intdigest(c): len(c) for c in chunks(text.encode("utf-8", "replace"))}


def written(fingerprint: dict[int, int]) -> str:
    """A fingerprint as text: digest and length of each chunk in hexadecimal."""
    return " ".join([f"{d:016x}{n:x}" for d, n in fingerprint.items()])


def contained(one: dict[int, int], other: dict[int, int]) -> float:
    """Share of the first text's length that stands in chunks the other has, too. An empty text is in every text."""
    total = sum(one.values())
    return sum(n for d, n in one.items() if d in other) / total if total else float(not other)


def with_next(docs: DataFrame, compute, schema: str, key: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Rows (key, text) in ascending order of ``key``, each together with the one after it.

    ``compute(keys, texts, next_texts)`` gets lists of neighbours and returns the arrays of ``schema``. After the last row
    comes the first. Rows without a key come before all others, and equal keys are ordered by their texts. The rows are
    dealt into ranges of keys, of which each also gets the first row of the next, so no text is needed elsewhere.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("key", F.lit(-(2**63)))
    count = ranges or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted({int(x) for x in rows.select(F.col("key").cast("double").alias("key")).approxQuantile("key", [i / count for i in range(1, count)], 0.2 / count)})
    bounds = F.array(*(F.lit(e) for e in edges)) if edges else F.array().cast("array<bigint>")
    rows = rows.withColumns({"place": place}).withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("place"))))
    firsts = sorted((r["range"], r["first"]) for r in rows.groupBy("range").agg(F.min("place").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # as many entries as ranges
    guest = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("place")] if before else F.lit(None).cast("int")
    own, seen = F.struct(F.col("range"), F.lit(0).alias("guest")), F.struct(guest.alias("range"), F.lit(1).alias("guest"))
    dealt = rows.select("key", "text", "place", F.explode(F.when(guest.isNull(), F.array(own)).otherwise(F.array(own, seen))).alias("to"))
    dealt = dealt.select("key", "text", "place", "to.*").repartition("range").sortWithinPartitions("range", "guest", "place", "text")

    def run(batches):
        held = None
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for row in zip(*(piece.column(c).to_pylist() for c in ("key", "text", "range", "guest")), strict=True):
                    if held and held[2] == row[2]:
                        out.append((held[0], held[1], row[1]))
                    held = None if row[3] else row
                    # Copies of a guest's row may follow it; they have no row of their own to wait for.
                if out:
                    yield pa.RecordBatch.from_arrays(compute(*map(list, zip(*out, strict=True))), names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    return dealt.mapInArrow(run, schema)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``following``, as long or as long as that goes."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, which ends like the next document begins.

    ``near_edited`` and ``near_next`` tell how much of the document the edited text and the next document contain.
    """

    def compute(keys: list, texts: list[str], following: list[str]) -> list[pa.Array]:
        changed = [edited(t, n) for t, n in zip(texts, following, strict=True)]
        own, new, after = ([digests(t) for t in ts] for ts in (texts, changed, following))
        return [
            pa.array(keys, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array(map(written, own), pa.string()), pa.array(map(written, new), pa.string()),
            pa.array(map(contained, own, new), pa.float64()), pa.array(map(contained, own, after), pa.float64()),
        ]

    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return with_next(table(spark, root, "documents"), compute, schema)
