"""Web archives: WARC files of one gzip member per record, written and read with Spark.

The writer turns pages into archives of bounded size and stores each as a file.
The reader goes through an archive in order: it inflates one member after the
other, takes the block that ``Content-Length`` frames, and checks the digest.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes after which an archive is full.
ARCHIVE_BYTES = 4 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Spark's text writer ends each row with a separator.  An empty gzip member there leaves the file valid.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_ID = "urn:page:"


def sha1_base32(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += [f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def members(data: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The inflated gzip members of an archive, in order."""
    view, at = memoryview(data), 0
    while at < len(view):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            piece = view[at : at + step]
            parts.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(data: bytes) -> Iterator[dict]:
    """The records of one archive; ``valid`` tells whether a payload has the digest it claims."""
    for member in members(data):
        if not member:
            continue
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) < length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
            "payload_digest": digest,
            "valid": revisit or sha1_base32(payload) == digest,
            "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per page to new files in ``folder``.

    Of pages with equal payloads the one with the largest id is a response and
    the others revisit it.  A NULL page has an empty payload, a page with a NULL
    url no target; pages with a NULL id are left out.  ``date`` is the capture
    time, as in ``2024-01-31T00:00:00Z``.  Ids are integers.
    """
    payload = F.coalesce(F.col(f"`{html_col}`").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), payload.alias("payload")).where("id is not null").withColumn("digest", F.sha1("payload"))
    marked = rows.select("id", "digest")
    latest = marked.groupBy("digest").agg(F.max("id").alias("latest"), F.min("id").alias("earliest")).where("latest > earliest").drop("earliest")
    # Joined first without payloads: equal pages may be very many, (id, digest) hardly repeats.
    revisits = marked.join(latest, "digest").where("id < latest").distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                parts.append(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                size += len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["archive"])
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["archive"])

    archives = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "latest").mapInArrow(pack, "archive binary")
    text = archives.select(F.col("archive").cast("string").alias("value"))
    text.write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, with their payloads or without.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to`` (record id),
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``valid`` and ``payload``
    (NULL for revisits).  A truncated or wrongly framed archive is an error.
    """
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "valid", *["payload"] * payloads]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), *[pa.binary()] * payloads]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                found = list(read_records(archive.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, kinds, strict=True)], names)

    schema = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, valid boolean" + ", payload binary" * payloads
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)


def page_number(record_id: str) -> Column:
    """The page id in a record id that :func:`write_archives` gave."""
    return F.substring(F.col(record_id), len(_ID) + 1, 40).cast("long")
