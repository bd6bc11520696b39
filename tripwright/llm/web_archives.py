"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into independent frames, so any record can be read by decompressing its frame
alone.  A seek table at the end of each file, in a frame that other tools skip, gives the sizes of
all frames; an index maps each record to its file, frame and offset inside the frame.

Pages with equal payloads are stored once: the one with the largest id is a response, the others
are revisits that refer to it.  Payloads below ``MIN_SHARED_BYTES`` are always stored.  A null
payload is an empty one.  Rows that repeat the largest id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.files import open_folder, read_part
from tripwright.llm.skew import frequent_keys, join_spread
from tripwright.llm.textarrays import slices
from tripwright.storage import Workspace

MIN_SHARED_BYTES = 1000
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30

#: Numbers that mark a skippable frame with a seek table, and the table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def make_record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record; with ``original``, a revisit of that page, which leaves the payload out."""
    body = _HTTP + (payload if original is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if original is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _record_id(original)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes]:
    """The fields and payload of the record at an offset."""
    end = data.index(b"\r\n\r\n", start)
    version, *lines = data[start:end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError("no record starts here")
    fields = dict(line.split(": ", 1) for line in lines)
    body = data[end + 4 : end + 4 + int(fields["Content-Length"])]
    return fields, body[body.index(b"\r\n\r\n") + 4 :]


class Bundle:
    """Builds one file: add records, then take the bytes that are ready after each."""

    def __init__(self):
        self.frames: list[tuple[int, int]] = []
        self._records: list[bytes] = []
        self._size = self.written = 0

    def add(self, record: bytes) -> tuple[int, int, bytes]:
        """Frame and offset of the record, and what to write now."""
        place = len(self.frames), self._size
        self._records.append(record)
        self._size += len(record)
        return *place, self.close_frame() if self._size >= FRAME_BYTES else b""

    def close_frame(self) -> bytes:
        if not self._records:
            return b""
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self._records))
        self.frames.append((len(frame), self._size))
        self.written += len(frame)
        self._records, self._size = [], 0
        return frame

    def seek_table(self) -> bytes:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        return struct.pack("<II", SKIPPABLE, len(table)) + table


def frame_places(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the end of a file."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", read_part(file, size - 9, 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    places, at = [], 0
    for length, _ in struct.iter_unpack("<II", read_part(file, size - 9 - 8 * count, 8 * count)):
        places.append((at, length))
        at += length
    return places


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives under ``folder`` and return their index.

    The index has a row per page: ``(page_id, file, frame, offset)``.  Only files in the index
    count: those of a task that ran twice have names of their own.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))
    pages = pages.withColumn("digest", F.when(F.octet_length("text") >= MIN_SHARED_BYTES, F.sha1(F.col("text").cast("binary"))))
    shared = pages.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("size"))
    work = Workspace(pages.sparkSession, "archives")
    shared = work.store(shared.where("size > 1"), "shared")
    marked = join_spread(pages, shared.drop("size"), frequent_keys(shared.drop("original"), work), "page_id", "left")
    marked = marked.select("page_id", "url", "text", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        bundle = out = None
        try:
            for batch in batches:
                for part in slices(batch, "text"):
                    index = []
                    for row in part.to_pylist():
                        if bundle is None:
                            bundle, name = Bundle(), f"{uuid.uuid4().hex}.warc.zst"
                            out = system.open_output_stream(f"{path}/{name}", compression=None)
                        frame, offset, ready = bundle.add(make_record(row["page_id"], row["url"], row["text"].encode(), row["original"], date))
                        index.append({"page_id": row["page_id"], "file": name, "frame": frame, "offset": offset})
                        out.write(ready)
                        if bundle.written >= FILE_BYTES:
                            out.write(bundle.close_frame() + bundle.seek_table())
                            out.close()
                            bundle = None
                    yield pa.RecordBatch.from_pylist(index, _INDEX)
            if bundle is not None:
                out.write(bundle.close_frame() + bundle.seek_table())
        finally:
            if out is not None and not out.closed:
                out.close()

    return work.store(marked.mapInArrow(run, "page_id long, file string, frame int, offset long"), "index")


_INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])
_RECORD = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of an index, or of any part of it, from their frames.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, payload)``; size and
    digest are those of the full payload, which a revisit itself leaves out (null).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        opened, places, at, data = None, [], None, b""
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if at != (row["file"], row["frame"]):
                    if at is None or at[0] != row["file"]:
                        opened = system.open_input_file(f"{path}/{row['file']}")
                        places = frame_places(opened)
                    at = row["file"], row["frame"]
                    data = zstandard.ZstdDecompressor().decompress(read_part(opened, *places[row["frame"]]))
                fields, payload = parse_record(data, row["offset"])
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                stored = fields["WARC-Type"] == "response"
                if stored and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of page {row['page_id']} is damaged")
                refers_to = None if stored else int(fields["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))
                kept = payload if stored and payloads else None
                rows.append((row["page_id"], int(fields["Payload-Length"]), digest, fields["WARC-Type"], refers_to, kept))
                size += len(kept or b"")
                if size >= 8 << 20:
                    yield _records(rows)
                    rows, size = [], 0
            yield _records(rows)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return index.select("page_id", "file", "frame", "offset").mapInArrow(run, schema)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(_RECORD)], schema=_RECORD)
