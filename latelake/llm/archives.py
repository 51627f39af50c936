"""WARC archives in Zstandard frames, with a shared dictionary in front.

An archive starts with a skippable frame that holds a compression dictionary;
then every record is one frame. Archives are written and read through Spark,
so they can lie in any store that the cluster uses. Spark's text writer puts a
separator after each row; here it is an empty skippable frame, which readers
of the format pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLE_PAGES, _DICTIONARY_BYTES, _CHUNK = 300, 64_000, 1 << 15


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the response's head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", date),
            ("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")),
            ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Record:
    """A record read back: its headers, the payload (empty for a revisit) and the payload's full length."""

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int

    def page(self, header: str) -> int | None:
        """The page number in a header that names a record; None if there is none."""
        number = self.headers.get(header, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None


def parsed(data: bytes) -> Record:
    """Check a record's form, lengths and digest. Raises ValueError where they are wrong."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/1.") or not blank or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"not a whole WARC record: {headers.get('WARC-Record-ID')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    payload_bytes = int(http.rpartition(b"Content-Length: ")[2])
    if headers["WARC-Type"] == "response" and (len(payload) != payload_bytes or f"sha1:{payload_digest(payload)}" != headers["WARC-Payload-Digest"]):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} differs from its headers")
    return Record(headers, payload, payload_bytes)


def records(archive: bytes) -> Iterator[Record]:
    """The records of an archive, one frame at a time."""
    view, place, dictionary = memoryview(archive), 0, None
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    content = archive[8 : 8 + size]
    if content[:4] == zstandard.FRAME_HEADER:
        content = zstandard.ZstdDecompressor().decompress(content)
    dictionary = zstandard.ZstdCompressionDict(content)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    place = 8 + size
    while place < len(archive):
        magic, size = struct.unpack_from("<II", archive, place)
        if magic & ~0xF == 0x184D2A50:
            place += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if place >= len(archive):
                raise ValueError("the archive ends within a frame")
            chunk = view[place : place + _CHUNK]
            parts.append(frame.decompress(chunk))
            place += len(chunk)
        place -= len(frame.unused_data)
        yield parsed(b"".join(parts))


def dictionary_of(pages: DataFrame, text: str) -> bytes:
    """A compression dictionary from up to 300 pages, taken evenly by hash."""
    n = max(1, pages.count())
    near = pages.select(F.col(text).alias("text")).where(
        (F.length("text") > 0) & (F.pmod(F.xxhash64("text"), F.lit(n)) < 2 * _SAMPLE_PAGES)).limit(_SAMPLE_PAGES)
    samples = [r.text.encode()[:20_000] for r in near.collect()]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from: its own words are the dictionary
        return (b"".join(samples) or b"<!DOCTYPE html><html><head></head><body></body></html>")[:_DICTIONARY_BYTES]


def with_originals(pages: DataFrame, key: str, text: str, smallest: int) -> DataFrame:
    """page, url, html and ``original``: the least page with the same payload of ``smallest`` bytes or more, unless it is the page itself."""
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col("url").cast("string").alias("url"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    firsts = rows.where(F.octet_length("html") >= smallest).groupBy("digest").agg(F.min("page").alias("first"))
    return rows.join(firsts, "digest", "left").select("page", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page")), F.col("first")).alias("original"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", text: str = "html", smallest: int = 0) -> None:
    """Write every page as a record into archives below ``folder``, one for each task.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the least key becomes a response and the others revisits of it. A null
    payload is empty. Pages without a key are written too; they are never the
    original of another page.
    """
    content = dictionary_of(pages, text)
    shared = pages.sparkSession.sparkContext.broadcast(content)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        started = False
        for batch in batches:
            frames = [] if started else [struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value]
            started = True
            for page, url, html, original in zip(*(batch.column(c) for c in ("page", "url", "html", "original"))):
                frames.append(writer.compress(record(page.as_py(), url.as_py(), html.as_buffer().to_pybytes(), original.as_py(), date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = with_originals(pages, key, text, smallest).mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(folder)


def read_archives(spark: SparkSession, folder: str, key: str = "page_id") -> DataFrame:
    """Every record of the archives below ``folder``, checked while it is read.

    Returns the page's key, payload_bytes and payload_digest (both of the full
    payload, for revisits too), record_type, refers_to (the page that a
    revisit repeats), url and payload (null for revisits).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found: list[tuple] = []
                size = 0
                for r in records(archive.as_py()):
                    kind = r.headers["WARC-Type"]
                    found.append((r.page("WARC-Record-ID"), r.payload_bytes, r.headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind,
                                  r.page("WARC-Refers-To"), r.headers["WARC-Target-URI"], None if kind == "revisit" else r.payload))
                    size += len(r.payload)
                    if size > 8_000_000:
                        yield _rows(found)
                        found, size = [], 0
                if found:
                    yield _rows(found)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0").select("content")
    schema = f"`{key}` long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    names[0] = key
    return archives.mapInArrow(run, schema)


def archived_pages(pages: DataFrame, key: str = "page_id", text: str = "html") -> DataFrame:
    """Write ``pages`` to archives in the cluster's shared folder and list what the archives hold."""
    folder = work_dir(pages.sparkSession, "archives")
    write_archives(pages, folder, key, text)
    return read_archives(pages.sparkSession, folder, key).drop("url", "payload")
