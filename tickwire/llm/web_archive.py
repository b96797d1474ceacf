"""Web archives: WARC records in seekable Zstandard files.

An archive is a row of independent Zstandard frames, each with about
``frame_bytes`` of records, and a seek table at its end (the seekable format:
any Zstandard tool can read the file, and one that knows the table can start
at any frame). A record is found by its archive, its frame and its offset in
the frame's text, so reading it costs one frame.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from uuid import UUID

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SEEK_TABLE = 0x184D2A5E                # a skippable frame, which plain readers pass over
_SEEKABLE = struct.pack("<I", 0x8F92EAB1)   # the last four bytes of every archive
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMED, _UNNAMED = 0x7061676573008000, 0x7061676573008001  # upper halves of the record ids of pages with and without an id
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
          "payload binary, archive string, frame int, offset int")


def record_id(page_id: int | None, unnamed: int = 0) -> str:
    """The record id of a page; the page's id can be read back from it. ``unnamed`` tells pages without one apart."""
    high, low = (_UNNAMED, unnamed) if page_id is None else (_NAMED, page_id)
    return f"<urn:uuid:{UUID(int=(high << 64) | (low & (1 << 64) - 1))}>"


def page_of(name: str) -> int | None:
    high, low = divmod(UUID(name.strip("<>")).int, 1 << 64)
    return None if high != _NAMED else low - (1 << 64 if low >> 63 else 0)


def _record(page_id: int | None, url: str | None, payload: bytes, sha1: str, first_id: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the headers alone where an equal payload is stored elsewhere."""
    revisit = first_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, int(sha1[:16], 16)),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": record_id(first_id) if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """An archive being put together."""

    def __init__(self, frame_bytes: int) -> None:
        self.frame_bytes, self.frames, self.table, self.open, self.size = frame_bytes, [], [], bytearray(), 0
        self.press = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> None:
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = self.press.compress(bytes(self.open))
            self.frames.append(frame)
            self.table.append(struct.pack("<II", len(frame), len(self.open)))
            self.size += len(frame)
            self.open = bytearray()

    def close(self) -> bytes:
        """All frames and the seek table, up to the closing ``_SEEKABLE``."""
        self.close_frame()
        entries = b"".join(self.table)
        return b"".join([*self.frames, struct.pack("<II", _SEEK_TABLE, len(entries) + 9), entries,
                         struct.pack("<IB", len(self.table), 0)])


def frame_places(data: bytes) -> list[tuple[int, int]]:
    """Start and size of every frame of an archive, from its seek table."""
    if data[-4:] != _SEEKABLE:
        raise ValueError("no seekable archive")
    count = struct.unpack("<I", data[-9:-5])[0]
    sizes = [size for size, _ in struct.iter_unpack("<II", data[-9 - 8 * count:-9])]
    return list(zip(accumulate(sizes, initial=0), sizes))


class Record(NamedTuple):
    fields: dict[str, str]
    http: bytes
    payload: bytes
    end: int


def parse_record(text: bytes, offset: int) -> Record:
    """The record that starts at ``offset`` of a frame's text."""
    head_end = text.index(b"\r\n\r\n", offset)
    lines = text[offset:head_end].decode("utf-8").split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    end = head_end + 4 + int(fields["Content-Length"])
    http, _, payload = text[head_end + 4:end].partition(b"\r\n\r\n")
    return Record(fields, http, payload, end + 4)


def _row(record: Record, archive: str, frame: int, offset: int) -> tuple:
    fields, revisit = record.fields, record.fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", record.http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (size != len(record.payload) or base64.b32encode(hashlib.sha1(record.payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']} in {archive} is damaged")
    return (page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            page_of(fields["WARC-Refers-To"]) if revisit else None, digest, size, None if revisit else record.payload,
            archive, frame, offset)


def _rows(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in RECORD.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def with_first_copies(pages: DataFrame, min_revisit_bytes: int = 0, buckets: int = 1024) -> DataFrame:
    """(page_id, url, payload, sha1, first_id): first_id names the page that stores an equal payload for this one.

    That is the copy with the smallest id. Copies are counted per payload and
    bucket of page ids before buckets are compared, so a payload that a third
    of all pages share is spread over all tasks. Rows without a payload of
    their own to refer to have no first_id: first copies, pages without an id
    whose copies have none either, and payloads under ``min_revisit_bytes``.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("sha1"),
                       F.pmod(F.xxhash64("page_id", "url"), F.lit(buckets)).alias("bucket"))
    firsts = (rows.groupBy("sha1", "bucket").agg(F.min("page_id").alias("first_id"))
              .withColumn("first_id", F.min("first_id").over(Window.partitionBy("sha1"))))
    other = (F.length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(firsts.hint("shuffle_hash"), ["sha1", "bucket"]).select(
        "page_id", "url", "payload", "sha1", F.when(other, F.col("first_id")).alias("first_id"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20,
                   archive_bytes: int = 32 << 20, date: dt.datetime | None = None) -> None:
    """Write one record for every row of ``pages`` (page_id, url, html) to archives under ``path``.

    Equal payloads of at least ``min_revisit_bytes`` are stored once, by the
    page with the smallest id; the others become revisits that refer to it.
    Null html is an empty payload; rows that repeat the smallest id of their
    payload are all stored; white space and control characters in urls are
    percent-encoded. A payload of any length stays in one frame, which grows
    to hold it. Archives end after ``archive_bytes``, compressed. They are
    committed like any table, so failed tasks leave none behind; ``path`` must be
    new. ``date`` is the time of the crawl, by default now.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, count, bundle = TaskContext.get().partitionId(), 0, _Bundle(frame_bytes)
        for batch in batches:
            for page_id, url, payload, sha1, first_id in batch.itertuples(index=False, name=None):
                ids = (None if pd.isna(x) else int(x) for x in (page_id, first_id))
                bundle.add(_record(next(ids), url, bytes(payload), sha1, next(ids), stamp))
                if bundle.size >= archive_bytes:
                    yield pd.DataFrame({"archive": [f"{part:06d}-{count:04d}"], "data": [bundle.close()]})
                    count, bundle = count + 1, _Bundle(frame_bytes)
        if bundle.size or bundle.open:
            yield pd.DataFrame({"archive": [f"{part:06d}-{count:04d}"], "data": [bundle.close()]})

    rows = with_first_copies(pages, min_revisit_bytes).withColumns(
        {name: F.col(name).cast("string") for name in ("page_id", "first_id")})
    # The text writer passes bytes through as they are and ends each row, here a whole file, with the separator given.
    (rows.mapInPandas(pack, "archive string, data binary").select("archive", F.col("data").cast("string").alias("value"))
     .write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", _SEEKABLE.decode("latin-1")).text(path))


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path`` (``RECORD``), checked against its digest.

    ``payload`` is null for revisits. ``archive``, ``frame`` and ``offset``
    say where the record starts: stored without the payload, these rows are
    the index that ``fetch_records`` needs.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                for number, (start, size) in enumerate(frame_places(data)):
                    text, offset, rows = zstandard.ZstdDecompressor().decompress(data[start:start + size]), 0, []
                    while offset < len(text):
                        record = parse_record(text, offset)
                        rows.append(_row(record, archive, number, offset))
                        offset = record.end
                    yield _rows(rows)

    return _archives(spark, path).mapInPandas(unpack, RECORD)


def fetch_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The records at the places (archive, frame, offset) in ``wanted``; only their frames are unpacked."""
    places = wanted.groupBy("archive", "frame").agg(F.collect_set("offset").alias("offsets"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data, frames in zip(batch["path"], batch["content"], batch["frames"]):
                places = frame_places(data)
                for frame, offsets in ((f["frame"], f["offsets"]) for f in frames):
                    start, size = places[frame]
                    text = zstandard.ZstdDecompressor().decompress(data[start:start + size])
                    yield _rows([_row(parse_record(text, offset), archive, frame, offset) for offset in offsets])

    grouped = places.groupBy("archive").agg(F.collect_list(F.struct("frame", "offsets")).alias("frames"))
    return (_archives(spark, path).join(grouped, F.col("path") == F.col("archive")).select("path", "content", "frames")
            .mapInPandas(unpack, RECORD))
