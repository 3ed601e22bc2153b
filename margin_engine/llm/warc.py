"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a bundle is a row
of such frames with a seek table at its end, in the public seekable format. An
index maps each record to its bundle, frame and place in the frame, so that one
record can be read without touching the rest. Pages with equal payloads are
stored once; the others are revisit records that name the stored one.
"""

from __future__ import annotations

import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.texts import read_table
from margin_engine.session import run_dir, stored

FRAME_BYTES = 1 << 20  # uncompressed; a longer record has a frame of its own
BUNDLE_BYTES = 256 << 20  # compressed
LEVEL = 3
MIN_REVISIT_BYTES = 0
#: Magic numbers of the seekable format: a skippable frame holds the table, its last four bytes identify it.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "id long, bundle string, frame int, offset long, length long"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": record_name(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + (b"" if revisit else payload) + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` (named as RECORDS) and where the next one begins."""
    head_end = data.index(b"\r\n\r\n", start)
    warc = _fields(data[start:head_end])
    block, end = head_end + 4, head_end + 4 + int(warc["Content-Length"])
    http_end = data.index(b"\r\n\r\n", block)
    record = {
        "id": _page_id(warc["WARC-Record-ID"]),
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": _page_id(warc.get("WARC-Refers-To")),
        "payload_bytes": int(_fields(data[block:http_end])["Content-Length"]),
        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": data[http_end + 4 : end] if warc["WARC-Type"] == "response" else None,
    }
    return record, end + 4


@dataclass
class BundleWriter:
    """Writes records into one bundle; ``close`` appends the seek table."""

    path: str
    places: list[tuple] = field(default_factory=list)  # rows of the index
    sizes: list[tuple[int, int]] = field(default_factory=list)  # compressed and plain size of each frame
    frame: bytearray = field(default_factory=bytearray)

    def __post_init__(self) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0])
        self.out = store.open_output_stream(path, compression=None)  # frames are compressed here

    def add(self, page_id: int | None, record: bytes) -> None:
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.end_frame()
        self.places.append((page_id, self.path, len(self.sizes), len(self.frame), len(record)))
        self.frame += record

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(LEVEL).compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def written(self) -> int:
        return sum(packed for packed, _ in self.sizes)

    def close(self) -> pd.DataFrame:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()
        return pd.DataFrame(self.places, columns=["id", "bundle", "frame", "offset", "length"]).astype({"id": "Int64"})


def frame_places(file: BinaryIO) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame, from the seek table at the file's end."""
    file.seek(-9, 2)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    file.seek(-9 - 8 * frames, 2)
    places, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * frames)):
        places.append((start, packed))
        start += packed
    return places


def read_frame(file: BinaryIO, place: tuple[int, int]) -> bytes:
    file.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(file.read(place[1]))


def write_warc(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Archives all pages in bundles under ``folder`` and returns their index (INDEX), one row per page.

    ``folder`` is a path or URI that all executors can write. Of pages with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id
    holds the payload. NULL html is an empty payload; pages without an id hold
    theirs only if no page of the group has an id. Repeated rows are archived
    each time. Bundles that the index does not name come from failed tasks.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy(F.sha1("payload").alias("same"))
    shared = digests.agg(F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1 and holder is not null")
    shared = stored(shared.select("same", "holder"), "shared-payloads")
    large_enough = F.length("payload") >= min_revisit_bytes
    rows = rows.join(shared, (F.sha1("payload") == F.col("same")) & large_enough, "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for row in batch.astype({"id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                page_id, refers_to = (None if x is pd.NA else int(x) for x in (row.id, row.refers_to))
                bundle = bundle or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                body = bytes(row.payload)
                bundle.add(page_id, warc_record(page_id, row.url, body, payload_digest(body), refers_to, date))
                if bundle.written() > BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return stored(rows.mapInPandas(archive, INDEX), "warc-index")


def read_warc(index: DataFrame) -> DataFrame:
    """All records (RECORDS) of the bundles that ``index`` names, read frame by frame."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bundle in (bundle for batch in batches for bundle in batch["bundle"]):
            store, path = fs.FileSystem.from_uri(bundle)
            with store.open_input_file(path) as file:
                for place in frame_places(file):
                    data, at, found = read_frame(file, place), 0, []
                    while at < len(data):
                        record, at = parse_record(data, at)
                        found.append(record)
                    yield pd.DataFrame(found).astype({"id": "Int64", "refers_to": "Int64"})

    bundles = index.select("bundle").distinct()
    # One task for each bundle: by the size of their names alone Spark would put all bundles into one task.
    return bundles.repartition(max(1, bundles.count())).mapInPandas(records, RECORDS)


def read_records(wanted: DataFrame) -> DataFrame:
    """The records (RECORDS) of some rows of an index, reading only the frames that hold them."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (bundle, frame), rows in batch.groupby(["bundle", "frame"]):
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as file:
                    data = read_frame(file, frame_places(file)[frame])
                found = pd.DataFrame([parse_record(data, at)[0] for at in rows["offset"]])
                yield found.astype({"id": "Int64", "refers_to": "Int64"})

    return wanted.mapInPandas(records, RECORDS)


def run_warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists what the archives hold, read back from their bundles."""
    index = write_warc(read_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    return read_warc(index).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
