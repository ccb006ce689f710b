"""Web archives as seekable Zstandard bundles.

WARC records are grouped into Zstandard frames that unpack independently.  A
bundle ends with the seek table of the Zstandard seekable format, so readers find
each frame's start without unpacking what lies before, and an index maps record
ids to their frame and their offset in it.
Pages with equal content are stored once; the others become revisit records.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 100
#: A bundle is closed once it has this many bytes.
BUNDLE_BYTES = 64_000_000
#: A frame is closed once its records have this many bytes; reading one record unpacks one frame.
FRAME_BYTES = 500_000

# The seekable format's constants: a skippable frame holding 8 bytes for each frame and a 9-byte footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id long, bundle string, frame int, offset long, length long"


def pack_record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record.  A revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def unpack_records(raw: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each of the records that follow each other in ``raw``."""
    fields = lambda part: dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
    at = 0
    while at < len(raw):
        block = raw.index(b"\r\n\r\n", at) + 4
        warc = fields(raw[at:block - 4])
        end = block + int(warc["Content-Length"])
        payload = raw.index(b"\r\n\r\n", block) + 4
        yield warc, fields(raw[block:payload - 4]), raw[payload:end]
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: packed and unpacked size of each frame, their number, and the format's mark."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE_MAGIC)


def frame_offsets(file) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the seek table at the end of an open bundle."""
    size = file.size()
    count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard bundle")
    entry = 12 if flags & 0x80 else 8
    table = file.read_at(count * entry, size - 9 - count * entry)
    out, at = [], 0
    for i in range(count):
        packed = struct.unpack_from("<I", table, i * entry)[0]
        out.append((at, packed))
        at += packed
    return out


def _first_copies(pages: DataFrame) -> DataFrame:
    """Pages with digest, and ``refers_to`` where an earlier page has the same payload."""
    pages = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return (pages.join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first"))


def write_archive(pages: DataFrame, folder: str, index: str) -> DataFrame:
    """Write a record per page to bundles in ``folder`` and return the index, saved under ``index``.

    ``pages`` has page_id, url and html; null html is an empty payload.  Of equal
    payloads of at least 100 bytes the smallest page_id is stored, the others
    refer to it; if that id itself repeats, each of its rows is stored.  A task
    that is run again writes bundles under new names, and the index lists only
    those of the run that was accepted.  ``folder`` is a path or URI that all
    executors reach.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        pack = zstandard.ZstdCompressor(level=3).compress
        rows = (r for b in batches for r in b.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, frames, entries, written = f"{uuid.uuid4().hex}.warc.zst", [], [], 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and written < BUNDLE_BYTES:
                    records, size = [], 0
                    while row is not None and size < FRAME_BYTES:
                        records.append(pack_record(row.page_id, row.url, row.payload, row.digest,
                                                   None if pd.isna(row.refers_to) else int(row.refers_to), date))
                        entries.append((row.page_id, name, len(frames), size, len(records[-1])))
                        size += len(records[-1])
                        row = next(rows, None)
                    packed = pack(b"".join(records))
                    frames.append((len(packed), size))
                    out.write(packed)
                    written += len(packed)
                out.write(seek_table(frames))
            yield pd.DataFrame(entries, columns=["record_id", "bundle", "frame", "offset", "length"])

    _first_copies(pages).mapInPandas(run, INDEX_SCHEMA).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read every bundle that the index names back from its file.

    Per record: record_id, url, record_type, refers_to, payload_bytes and
    payload_digest of the full payload, and the payload itself, which is null
    for revisits.  Frames are found by the bundle's own seek table.  A stored
    payload that doesn't match its digest raises an error.
    """
    schema = ("record_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")

    def records(store, path: str) -> Iterator[tuple]:
        with store.open_input_file(path) as file:
            for at, size in frame_offsets(file):
                for warc, http, payload in unpack_records(zstandard.decompress(file.read_at(size, at))):
                    kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: {warc['WARC-Record-ID']} is damaged")
                    number = lambda name: int(warc[name].strip("<>").rpartition(":")[2]) if name in warc else None
                    yield (number("WARC-Record-ID"), warc["WARC-Target-URI"], kind, number("WARC-Refers-To"),
                           int(http["Content-Length"]), digest, payload if kind == "response" else None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pafs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in schema.split(", ")]
        for name in (n for b in batches for n in b["bundle"]):
            part, held = [], 0
            for record in records(store, f"{root}/{name}"):
                part.append(record)
                held += len(record[-1] or b"")
                if held > 4_000_000:
                    yield _frame(part, columns)
                    part, held = [], 0
            if part:
                yield _frame(part, columns)

    bundles = index.select("bundle").distinct()
    # The names alone would fit one partition; a task for each bundle reads them side by side.
    return bundles.repartition(max(bundles.count(), 1)).mapInPandas(run, schema)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=columns)
    return out.astype({"refers_to": "Int64"})


def read_record(index: DataFrame, folder: str, record_id: int) -> bytes | None:
    """The payload of one record, reading only its own frame; null for an unknown id."""
    entry = index.where(F.col("record_id") == record_id).first()
    if entry is None:
        return None
    store, root = pafs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{entry.bundle}") as file:
        at, size = frame_offsets(file)[entry.frame]
        frame = zstandard.decompress(file.read_at(size, at))
    warc, _, payload = next(unpack_records(frame[entry.offset:entry.offset + entry.length]))
    if warc["WARC-Type"] == "revisit":
        return read_record(index, folder, int(warc["WARC-Refers-To"].strip("<>").rpartition(":")[2]))
    return payload
