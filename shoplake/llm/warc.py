"""Web archives as seekable Zstandard bundles.

An archive is a run of WARC records, a few hundred kilobytes to an independent
Zstandard frame, and ends with the standard seek table: a skippable frame that
lists the sizes of all frames. The index maps each record's id to its archive,
its frame and its place within the frame, so one record costs one frame to read.
Pages with equal payloads are stored once; the others are revisit records that
refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, stored, table
from shoplake.session import run_dir

#: Bytes of records in a frame, before compression; a larger record gets a frame of its own.
FRAME = 256 << 10
#: Marks of a skippable frame and of a seek table's end, as the seekable format defines them.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id bigint, archive string, frame int, offset bigint, length bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, html string"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record with its payload, or a revisit record if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    heads = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Page-ID": "" if page_id is None else page_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        heads |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To-Page-ID": refers_to,
                  "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in heads.items()), "\r\n"]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def _heads(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:]), rest


def parse(data: bytes) -> tuple:
    """The columns of ``RECORD`` from one record. A revisit's payload stands elsewhere, its size in its HTTP header."""
    heads, rest = _heads(data)
    http, payload = _heads(rest[: int(heads["Content-Length"])])
    number = lambda name: int(heads[name]) if heads.get(name) else None
    whole = heads["WARC-Type"] == "response"
    return (number("WARC-Page-ID"), len(payload) if whole else int(http["Content-Length"]),
            digest(payload) if whole else heads["WARC-Payload-Digest"].removeprefix("sha1:"), heads["WARC-Type"],
            number("WARC-Refers-To-Page-ID"), heads["WARC-Target-URI"] or None, payload.decode("utf-8") if whole else None)


class BundleWriter:
    """Writes records to a stream as independent frames, then the seek table."""

    def __init__(self, out):
        self.out, self.frames, self.held, self.size = out, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        """The record's frame and its offset there."""
        if self.size and self.size + len(data) > FRAME:
            self.flush()
        place = len(self.frames), self.size
        self.held.append(data)
        self.size += len(data)
        return place

    def flush(self) -> None:
        if self.held:
            packed = self.packer.compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table; the last one stays at hand."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        count, _, mark = struct.unpack("<IBI", source.read(9))
        if mark != SEEKABLE:
            raise ValueError("not a seekable bundle")
        source.seek(size - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", source.read(8 * count)))
        self.starts, at = [], 0
        for packed, _ in self.sizes:
            self.starts.append(at)
            at += packed
        self.frame, self.data = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self.frame:
            self.source.seek(self.starts[frame])
            packed, size = self.sizes[frame]
            self.data, self.frame = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size), frame
        return self.data[offset : offset + length]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the index of records.

    ``folder`` is a path or URI that all executors reach. Of pages with equal payloads the one with the largest id is a
    response, and the others revisit it; a null html is an empty payload. A page without an id is always a response, as
    are rows that repeat the largest id. Each task attempt writes archives of its own, and the index, which is stored
    beside them, names only those of attempts that succeeded.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.unhex(F.sha1("html")))
    kept = own.groupBy("sha").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("sha", "kept")
    rows = own.join(kept, "sha", "left").select("page_id", "url", "html", F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, name = None, f"pages-{TaskContext.get().partitionId():06d}-{TaskContext.get().taskAttemptId()}.warc.zst"
        found = []
        for batch in batches:
            for piece in pieces(batch, "html"):
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in piece.columns), strict=True):
                    if bundle is None:
                        files, path = fs.FileSystem.from_uri(folder)
                        files.create_dir(path, recursive=True)
                        bundle = BundleWriter(files.open_output_stream(f"{path}/{name}", compression=None))
                    data = record(page_id, url, html.encode("utf-8", "replace"), refers_to)
                    found.append((page_id, name, *bundle.add(data), len(data)))
        if bundle is not None:
            bundle.close()  # only a complete archive gets into the index
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                names=["page_id", "archive", "frame", "offset", "length"])

    return stored(rows.mapInArrow(run, INDEX))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, as they stand in the archives under ``folder``.

    Frames are dealt to tasks whole, so each is read and unpacked once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        name, bundle = None, None
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                out = []
                for archive, frame, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns), strict=True):
                    if archive != name:
                        name, bundle = archive, BundleReader(files.open_input_file(f"{path}/{archive}"))
                    out.append(parse(bundle.read(frame, offset, length)))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds, strict=True)],
                                                 names=[c.split()[0] for c in RECORD.split(", ")])

    places = index.select("archive", "frame", "offset", "length")
    return places.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "offset").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to archives in the shared folder and read back, without its text."""
    folder = run_dir(spark, "warc")
    index = write_archives(table(spark, root, "pages"), folder)
    return read_archives(index, folder).drop("url", "html")
