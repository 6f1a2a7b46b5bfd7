"""Write and read WARC archives compressed with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary, and each record is a frame of
its own. Archives are written and read by Spark, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm.common import binary_values

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
# An empty skippable frame. Spark's text writer puts it behind each record, where readers pass over it.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("latin-1")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are always written out.
MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 32 * 1024
DICTIONARY_PAGES = 400
LEVEL = 3


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def record_id(page_id: int) -> str:
    return f"<{uuid.UUID(int=page_id & (1 << 64) - 1).urn}>"


def page_of(identifier: str) -> int:
    number = uuid.UUID(identifier.strip("<>")).int
    return number - (1 << 64) if number >> 63 else number


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that names the record which has it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    headers["WARC-Payload-Digest"] = f"sha256:{digest}"
    if revisit:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


@dataclass
class Record:
    headers: dict[str, str]
    payload_bytes: int
    payload: bytes | None

    @property
    def digest(self) -> str:
        return self.headers["warc-payload-digest"].removeprefix("sha256:")


def split_head(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and what follows them."""
    head, blank, body = data.partition(b"\r\n\r\n")
    start, *lines = head.split(b"\r\n")
    if not blank or not start.startswith(first):
        raise ArchiveError(f"no {first.decode()} header")
    pairs = [line.decode().partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ArchiveError("a header line without a colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def parse_record(data: bytes) -> Record:
    """One record, with its mandatory headers, lengths and payload digest checked."""
    headers, rest = split_head(data, b"WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ArchiveError(f"missing headers: {sorted(missing)}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError("Content-Length differs from the record's length")
    http, payload = split_head(rest[:-4], b"HTTP/1.")
    size = int(http["content-length"])
    if headers["warc-type"] == "revisit":
        if payload or "warc-refers-to" not in headers:
            raise ArchiveError("a revisit record has no payload and names another record")
        return Record(headers, size, None)
    if len(payload) != size:
        raise ArchiveError("the payload's length differs from its header")
    record = Record(headers, size, payload)
    if hashlib.sha256(payload).hexdigest() != record.digest:
        raise ArchiveError("the payload's digest differs from its header")
    return record


def frame_length(data: memoryview) -> int:
    """Bytes of the Zstandard frame that `data` begins with, from its block headers."""
    at = zstandard.frame_header_size(data)
    last = False
    while not last:
        if at + 3 > len(data):
            raise ArchiveError("a frame is cut off")
        header = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = bool(header & 1), header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)  # a run-length block stores a single byte
    return at + 4 * zstandard.get_frame_parameters(data[:18]).has_checksum


def read_archive(content: bytes) -> Iterator[Record]:
    """The records of an archive, one decoded at a time."""
    data, at, reader = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if at + 8 > len(data):
            raise ArchiveError("a frame is cut off")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(data):
                raise ArchiveError("a skippable frame is cut off")
            if magic == DICTIONARY_MAGIC and at == 0:
                stored = bytes(data[8 : 8 + size])
                if stored[:4] == struct.pack("<I", FRAME_MAGIC):  # dictionaries may be compressed themselves
                    stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
            at += 8 + size
        elif magic == FRAME_MAGIC:
            length = frame_length(data[at:])
            yield parse_record(reader.decompressobj().decompress(data[at : at + length]))
            at += length
        else:
            raise ArchiveError(f"no frame at byte {at}")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary fitted on some of the pages, `DICTIONARY_PAGES` at most; empty if they are too few."""
    samples = [bytes(r[0])[: 1 << 16] for r in pages.where("length(html) > 0").select(F.col("html").cast("binary")).limit(DICTIONARY_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:  # the samples have too little in common
        return b""


def with_originals(pages: DataFrame) -> DataFrame:
    """The pages with `digest` and `refers_to`, the smallest page_id with the same payload if it is another's."""
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long_enough = F.octet_length("html") >= MIN_REVISIT_BYTES
    firsts = marked.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    return marked.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", refers)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page (page_id, url, html) to archives in the folder `path`, one for each task.

    A null html is an empty payload and a null url is left out. Of pages with equal payloads of at least
    100 bytes, the one with the smallest page_id is written as a response and the others refer to it.
    """
    dictionary = train_dictionary(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer, begun = zstandard.ZstdCompressor(LEVEL, dict_data=shared, write_checksum=True), False
        for batch in batches:
            frames = [] if begun or not dictionary else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            begun = True
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
            for page_id, url, digest, refers_to, html in zip(*columns, binary_values(batch.column("html")), strict=True):
                frames.append(writer.compress(make_record(page_id, url, html, digest, refers_to, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = with_originals(pages).mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; a record that breaks the format fails the job.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload, which only
    response records have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held: list[tuple] = []
                for r in read_archive(content.as_py()):
                    h = r.headers
                    refers_to = page_of(h["warc-refers-to"]) if "warc-refers-to" in h else None
                    held.append((page_of(h["warc-record-id"]), h.get("warc-target-uri"), r.payload_bytes, r.digest, h["warc-type"], refers_to, r.payload))
                    if len(held) == 500:
                        yield rows(held)
                        held = []
                if held:
                    yield rows(held)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def rows(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
