"""Web archives as seekable Zstandard bundles.

A bundle is a complete ``.warc.zst`` file: WARC records in groups, each group an independent
Zstandard frame, and a seek table of the frames' sizes in a skippable frame at the end.  Beside
it goes an index from record identifiers to frame and offset inside the frame, so that one
record costs one frame to read.  Bundles are rows of a Parquet table, which puts them on any
store that Spark writes to and leaves no half-written archive behind when a task is lost.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import chunks, table
from eventide.session import run_folder

#: Frame types and marks of the seekable Zstandard format.
SKIPPABLE_FRAME, SEEK_TABLE_MARK = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 16 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
BUNDLE_TYPE = pa.schema([
    ("bundle", pa.string()), ("content", pa.binary()),
    ("records", pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int32())])))])
BUNDLE_DDL = "bundle string, content binary, records array<struct<record_id: string, frame: int, offset: int>>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the response holding it."""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
            "WARC-Target-URI": " ".join((url or "").split()), "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": str(len(payload)),
            "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of the record that starts at ``offset``."""
    end = data.index(b"\r\n\r\n", offset)
    head = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    block = data[end + 4:end + 4 + int(head["Content-Length"])]
    return head, block.split(b"\r\n\r\n", 1)[1]


class Bundle:
    """Collects records into frames and closes with the seek table."""

    def __init__(self):
        self.frames: list[tuple[bytes, int]] = []
        self.records: list[dict] = []
        self.open, self.size = bytearray(), 0

    def add(self, identifier: str, record: bytes) -> None:
        self.records.append({"record_id": identifier, "frame": len(self.frames), "offset": len(self.open)})
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
            self.frames.append((packed, len(self.open)))
            self.size += len(packed)
            self.open = bytearray()

    def close(self) -> dict:
        """The finished bundle as a row of the archive table, named by the digest of its content."""
        self.end_frame()
        entries = b"".join(struct.pack("<II", len(packed), size) for packed, size in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MARK)
        content = b"".join(packed for packed, _ in self.frames)
        content += struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)) + entries + footer
        return {"bundle": hashlib.sha256(content).hexdigest()[:32], "content": content, "records": self.records}


def frame_bounds(content: bytes) -> list[tuple[int, int]]:
    """Where each frame starts and ends, from the seek table at the end of the bundle."""
    count, _, mark = struct.unpack("<IBI", content[-9:])
    if mark != SEEK_TABLE_MARK:
        raise ValueError("no seek table at the end of the bundle")
    bounds, start = [], 0
    for packed, _ in struct.iter_unpack("<II", content[-9 - 8 * count:-9]):
        bounds.append((start, start + packed))
        start += packed
    return bounds


def read_record(content: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record of a bundle; only its frame is unpacked."""
    start, end = frame_bounds(content)[frame]
    return parse_record(zstandard.ZstdDecompressor().decompress(content[start:end]), offset)


def mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the smallest page id with the same payload, where that is another page.

    Only ids and digests are grouped; the payloads themselves meet their mark by page id, so a
    payload that a third of the pages share puts no load on one task.
    """
    keyed = pages.withColumn("payload_key", F.sha2("html", 256))
    narrow = keyed.where((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "payload_key")
    first = narrow.groupBy("payload_key").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    marks = (narrow.join(first.where("copies > 1").drop("copies"), "payload_key")
             .where("page_id != refers_to").distinct())
    return keyed.join(marks, ["page_id", "payload_key"], "left").drop("payload_key")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per page to a new archive table at ``path``.

    ``pages`` has ``page_id, url, html``; other columns are left out and a null html is an empty
    payload.  Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    smallest id holds the payload, and the others revisit it.  Rows that repeat a page id with the
    same payload, and rows without an id, are responses of their own.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        for batch in chunks(batches):
            for page in batch.to_pylist():
                record = warc_record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"])
                bundle.add(record_id(page["page_id"]), record)
                if bundle.size >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pylist([bundle.close()], BUNDLE_TYPE)
                    bundle = Bundle()
        if bundle.records:
            yield pa.RecordBatch.from_pylist([bundle.close()], BUNDLE_TYPE)

    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = mark_revisits(source, min_revisit_bytes).select("page_id", "url", "html", "refers_to")
    marked.mapInArrow(run, BUNDLE_DDL).write.option("compression", "none").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.

    The payload of a revisit is null; its digest and length are those of the full payload.  A
    response whose payload does not have the recorded digest raises an error.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def row(head: dict[str, str], payload: bytes) -> dict:
        digest, whole = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
        if whole and payload_digest(payload) != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        return {"page_id": page_of(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
                "refers_to": page_of(head.get("WARC-Refers-To")), "payload_digest": digest,
                "payload_bytes": int(head["X-Payload-Length"]), "payload": payload if whole else None}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in chunks(batches):
            for bundle in batch.to_pylist():
                bounds, offsets = frame_bounds(bundle["content"]), {}
                for entry in bundle["records"]:
                    offsets.setdefault(entry["frame"], []).append(entry["offset"])
                for frame, inside in offsets.items():
                    data = unpack.decompress(bundle["content"][slice(*bounds[frame])])
                    yield pa.RecordBatch.from_pylist([row(*parse_record(data, at)) for at in inside], kinds)

    return spark.read.parquet(path).mapInArrow(
        run, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
             "payload_bytes bigint, payload binary")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in a new folder below the shared one, and list the records read back from it."""
    path = run_folder(spark, "web_archive")
    write_archive(table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
