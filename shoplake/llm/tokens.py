"""Byte-pair encoding and decoding with reuse of text that repeats.

A rolling hash over the text's bytes decides where chunks end, so passages that
documents share fall into the same chunks wherever they stand. A task encodes
each chunk it meets once and remembers it. Tokens near a cut may depend on both
sides, so the words around every cut are encoded again as one piece. The join is
mended once the new encoding agrees exactly with both chunks where it meets
them; until then more words are taken, and in the end the whole text.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import kept, map_texts, pieces, table

#: Mean bytes of a chunk, and the bytes that the rolling hash sees.
CHUNK, WINDOW = 2048, 8
#: Bytes of chunks, and number of joins, that a task remembers; beyond that the older half is forgotten.
CHUNK_BYTES, JOINS = 16 << 20, 50_000
#: Whole words on either side of a cut that are encoded again: at first, and if that does not agree with the chunks.
REACH = (1, 8)
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: where the mixed hash of the last eight bytes is 0 modulo CHUNK, and its end."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:
        h[width:] = h[width:] + (h[:-width] << np.uint32(width * 4 % 32))
        width *= 2
    mixed = (h[:-1] * np.uint32(2654435761)) >> np.uint32(8)
    return [*(np.flatnonzero(mixed % np.uint32(CHUNK) == 0) + 1).tolist(), len(data)]


class Recent(dict):
    """A dictionary that ``tidy`` makes forget what was not used lately, once the sizes put in pass ``limit``."""

    def __init__(self, limit: int):
        self.limit, self.used, self.older = limit // 2, 0, {}

    def __missing__(self, key):
        found = self[key] = self.older[key]
        return found

    def put(self, key, value, size: int) -> None:
        self[key] = value
        self.used += size

    def has(self, key) -> bool:
        return key in self or key in self.older

    def tidy(self) -> None:
        if self.used > self.limit:
            self.older, self.used = dict(self), 0
            self.clear()


def chunks_of(data: bytes) -> list[bytes]:
    """``data`` in chunks that end at whole characters; one with too few words for two joins goes on to the next cut."""
    found, start = [], 0
    for stop in cuts(data) if data else ():
        if stop < len(data) and (data[stop] & 0xC0 == 0x80 or len(data[start:stop].split(None, 4)) < 5):
            continue
        found.append(data[start:stop])
        start = stop
    return found


def first_words(chunk: bytes, n: int) -> bytes:
    """The start of ``chunk`` up to the end of the ``n`` words after its first, which may be a part of a word."""
    parts = chunk.split(None, n + 1)
    return chunk[: len(chunk) - len(parts[-1])].rstrip() if len(parts) == n + 2 else chunk


def last_words(chunk: bytes, n: int) -> bytes:
    """The end of ``chunk`` from the white space before the ``n`` words before its last, which may be a part of a word."""
    parts = chunk.rsplit(None, n + 1)
    return chunk[len(parts[0]) :] if len(parts) == n + 2 else chunk


class Encoder:
    """Encodes whole texts with a tokenizer, each chunk once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks, self.joins = Recent(CHUNK_BYTES), Recent(JOINS)

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        out = []
        for start in range(0, len(texts), 32):  # the tokenizer's results are large until only the ids are kept
            part = [t.decode() for t in texts[start : start + 32]]
            out += [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return out

    def _learn(self, memory: Recent, texts: set, pieces_of, size_of) -> None:
        """Encode the pieces of those ``texts`` that ``memory`` lacks, and remember them."""
        new = [t for t in texts if not memory.has(t)]
        found = iter(self._ids([piece for t in new for piece in pieces_of(t)]))
        for t in new:
            memory.put(t, tuple(next(found) for _ in pieces_of(t)), size_of(t))

    def _mended(self, chunks: list[bytes], reach: int) -> bytes | None:
        """The tokens of a text of these chunks, or none if a join does not agree with the chunks beside it."""
        out, skip = [], 0
        for left, right in zip(chunks, chunks[1:]):
            before, after = last_words(left, reach), first_words(right, reach)
            old_left, old_right, new = self.joins[before, after]
            (ids,), (following,) = self.chunks[left], self.chunks[right]
            agree = old_left and old_right and ids.endswith(old_left) and following.startswith(old_right) and new[:4] == old_left[:4] and new[-4:] == old_right[-4:]
            if not agree or skip + len(old_left) > len(ids):
                return None
            out += [ids[skip : len(ids) - len(old_left)], new]
            skip = len(old_right)
        return b"".join([*out, self.chunks[chunks[-1]][0][skip:]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        self.chunks.tidy()
        self.joins.tidy()
        split = [chunks_of(text.encode("utf-8", "replace")) for text in texts]
        self._learn(self.chunks, {c for chunks in split for c in chunks}, lambda c: (c,), lambda c: 2 * len(c) + 200)
        out: list[bytes | None] = [None if chunks else b"" for chunks in split]
        for reach in REACH:
            open_ = [i for i, found in enumerate(out) if found is None]
            joins = {(last_words(a, reach), first_words(b, reach)) for i in open_ for a, b in zip(split[i], split[i][1:])}
            self._learn(self.joins, joins, lambda j: (*j, j[0] + j[1]), lambda j: 1)
            for i in open_:
                out[i] = self._mended(split[i], reach)
        return [self._ids([b"".join(chunks)])[0] if found is None else found for found, chunks in zip(out, split)]


def _encoder(path: str) -> Encoder:
    return kept(("encoder", path), lambda: Encoder(path))


def _tokens(path: str) -> pa.Array | None:
    return kept(("tokens", path), lambda: _token_texts(path))


def _token_texts(path: str) -> pa.Array | None:
    """Text of each token if the tokenizer decodes by joining them with spaces, else none."""
    from tokenizers import Tokenizer

    if json.loads(Path(path).read_text("utf-8"))["decoder"] is not None:
        return None
    tokenizer = Tokenizer.from_file(path)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))], pa.string())


def _decode(path: str, coded: list[bytes]) -> pa.Array:
    """Text of each run of tokens."""
    texts = _tokens(path)
    if texts is None:
        decoder = _encoder(path).tokenizer
        return pa.array([decoder.decode(np.frombuffer(t, "<u4").tolist(), skip_special_tokens=False) for t in coded], pa.string())
    ends = np.cumsum([0, *(len(t) // 4 for t in coded)]).astype(np.int32)
    found = texts.take(pa.array(np.frombuffer(b"".join(coded), "<u4")))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), found), " ")


def encode(docs: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and ``tokens``, the ids of the whole ``text`` as little-endian 32-bit numbers.

    ``path`` names the tokenizer's file, which every executor must have. No special tokens are added. Null and empty
    texts have no tokens; repeated rows are encoded alike.
    """
    schema = T.StructType([T.StructField("tokens", T.BinaryType())])
    return map_texts(docs, "text", keep, schema, lambda: lambda texts: [_encoder(path).encode(texts)])


def decode(encoded: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``encoded`` and ``decoded``, the text of its ``tokens``, special ones included."""
    own = encoded.select(*keep, F.col("tokens").alias("__tokens"))
    schema = T.StructType([own.schema[c] for c in keep] + [T.StructField("decoded", T.StringType())])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "__tokens"):
                found = _decode(path, [t or b"" for t in piece.column("__tokens").to_pylist()])
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], found], names=schema.names)

    return own.mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """What ``encode`` and then ``decode`` return, in one pass: half as many Python workers hold a tokenizer."""
    schema = T.StructType([T.StructField("tokens", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def both(texts: list[str]) -> list:
        coded = _encoder(path).encode(texts)
        return [coded, _decode(path, coded)]

    return map_texts(docs, "text", keep, schema, lambda: both)


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of the ids and of the text decoded from them."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, path, ["doc_id"]).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return token_digests(table(spark, root, "documents"))
