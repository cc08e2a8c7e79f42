"""WARC archives of web pages: written by Spark tasks, read back record by record.

Every record is a gzip member of its own.  Pages with equal payloads are
stored once: the others become ``revisit`` records that refer to it and repeat
its HTTP header (which states the payload's length) and digest, not its bytes.

The reader goes through an archive sequentially: it inflates member after
member in small steps, takes exactly ``Content-Length`` bytes of block from
each and checks the digests, so its memory is bounded by the largest record.
It also takes archives of other writers, with records of every type, chunked
or cut-off HTTP messages, and without optional headers.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeplume.llm.storage import table, written
from codeplume.session import fresh_folder

READ_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 30
WARC_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "record_id string, target_uri string, record_type string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


class ArchiveError(ValueError):
    """An archive is cut off, badly framed, or fails a digest."""


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_fits(stated: str, *contents: bytes) -> bool:
    """Whether a digest header (``sha1:`` in base32 or hex) fits one of the contents; other algorithms are not checked."""
    algorithm, _, value = stated.partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return True
    if len(value) == 40:
        return any(hashlib.sha1(c).hexdigest() == value.lower() for c in contents)
    return any(digest(c) == value.upper() for c in contents)


def dechunked(body: bytes) -> bytes:
    """An HTTP body without its chunk sizes; unchanged if it is not in chunks after all."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        n = int(size[1], 16)
        if n == 0:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n + 2
    # A body that was cut off ends within or after a chunk.
    return b"".join(parts) if parts and at >= len(body) else body


def member(record_id: str, uri: str | None, payload: bytes, payload_digest: str, refers_to: str | None, date: str = WARC_DATE) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        # Control characters would end the header line.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1F\x7F]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{refers_to}>")
    lines += [
        f"WARC-Payload-Digest: sha1:{payload_digest}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    head = ("\r\n".join(lines) + "\r\n\r\n").encode()
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head + block + b"\r\n\r\n") + deflate.flush()


def members(source: BinaryIO) -> Iterator[bytes]:
    """Contents of the gzip members of a file, inflated step by step."""
    inflate, parts, data = zlib.decompressobj(31), [], source.read(READ_BYTES)
    while data:
        parts.append(inflate.decompress(data))
        if inflate.eof:
            yield b"".join(parts)
            data, inflate, parts = inflate.unused_data, zlib.decompressobj(31), []
            data = data or source.read(READ_BYTES)
        else:
            data = source.read(READ_BYTES)
    if parts:
        raise ArchiveError("the archive ends inside a record")


def records(source: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, each framed by its stated length and checked by its block digest."""
    for content in members(source):
        head, gap, rest = content.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not gap or not version.startswith("WARC/"):
            raise ArchiveError("a gzip member does not start with a WARC header")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(headers["content-length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ArchiveError("a block does not have its stated length")
        if not digest_fits(headers.get("warc-block-digest", ""), block):
            raise ArchiveError(f"block digest mismatch in {headers.get('warc-record-id')}")
        yield Record(headers, block)


def _row(r: Record) -> tuple:
    h, kind, http, payload = r.headers, r.headers["warc-type"].lower(), b"", r.block
    if h.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = r.block.partition(b"\r\n\r\n")
    field = lambda name: (found := re.search(rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", http)) and found[1].strip()
    length = field(b"content-length") or b""
    size = int(length) if length.isdigit() else None
    stated = h.get("warc-payload-digest", "")
    if kind == "revisit":
        payload = None
    else:
        stored = payload
        if b"chunked" in (field(b"transfer-encoding") or b"").lower():
            payload, size = dechunked(stored), None
        # Writers take the digest before or after joining the chunks.
        whole = "warc-truncated" not in h
        if whole and (not digest_fits(stated, stored, payload) or kind == "response" and size not in (None, len(payload))):
            raise ArchiveError(f"payload length or digest mismatch in {h.get('warc-record-id')}")
        size = len(payload)
    bare = lambda x: x and x.strip("<>")
    named = stated.removeprefix("sha1:") or (None if payload is None else digest(payload))
    return bare(h.get("warc-record-id")), h.get("warc-target-uri"), kind, bare(h.get("warc-refers-to")), size, named, payload


def _open(path: str, mode: str):
    from pyarrow import fs

    where, name = fs.FileSystem.from_uri(path)
    if mode == "read":
        return where.open_input_stream(name, compression=None)
    where.create_dir(posixpath.dirname(name), recursive=True)
    return where.open_output_stream(name, compression=None)


def write_archives(pages: DataFrame, id_column: str, uri_column: str, payload_column: str, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row under ``folder``; returns ``(path, records)`` of the archives.

    Payloads are UTF-8 text, null counts as empty.  Of rows with equal
    payloads of at least ``min_bytes`` the one with the largest id is the
    response and the others revisit it; rows that repeat that id, and rows
    without an id, are responses too.  A null uri leaves out that header.
    Record ids are ``urn:record:<id>``.  Other columns are not read.

    A retried task writes new files, and only the files of successful tasks
    are listed.  ``folder`` must be a path or URI that every executor can write.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(uri_column).alias("uri"),
        F.expr(f"cast(coalesce(`{payload_column}`, '') as binary)").alias("payload"),
    ).withColumn("sha", F.unhex(F.sha1("payload")))
    # Ids and digests alone decide who revisits whom; the payloads then meet
    # that decision by (digest, id), which spreads a page with many copies.
    ids = rows.where(f"octet_length(payload) >= {int(min_bytes)}").select("sha", "id")
    keepers = ids.groupBy("sha").agg(F.max("id").alias("keeper"), F.min("id").alias("least")).where("least < keeper")
    revisits = ids.distinct().join(keepers.select("sha", "keeper"), "sha").where("id < keeper")
    joined = rows.join(revisits, ["sha", "id"], "left")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, size, n = None, "", 0, 0
        for frame in frames:
            for sha, rid, uri, payload, keeper in zip(frame.sha, frame.id, frame.uri, frame.payload, frame.keeper):
                if out is None:
                    path, size, n = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz"), 0, 0
                    out = _open(path, "write")
                name = f"urn:record:{'' if rid is None else rid}"
                data = member(name, uri, payload, base64.b32encode(sha).decode(), keeper and f"urn:record:{keeper}")
                out.write(data)
                size, n = size + len(data), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    # Ids travel as text: pandas would turn whole numbers with nulls into floats.
    text = joined.selectExpr("sha", "cast(id as string) as id", "cast(uri as string) as uri", "payload", "cast(keeper as string) as keeper")
    return written(text.mapInPandas(write, "path string, records bigint"), "warc-archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives in ``path``, one task at most per archive.

    Columns: ``record_id, target_uri, record_type, refers_to, payload_bytes,
    payload_digest, payload`` (null for revisits, and where ``payloads`` is
    off).  The payload is the body of an HTTP message, with its chunks joined,
    or else the whole block.  ``payload_bytes`` of a revisit is the length that
    its HTTP header states, null without one; a digest that the archive does
    not state is computed.  No archives give no rows.  Bad framing, and lengths
    or SHA-1 digests that do not fit, raise ``ArchiveError``; for records marked
    as truncated only the block is checked.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            for path in frame.path:
                with _open(path, "read") as source:
                    held, size = [], 0
                    for r in records(source):
                        row = _row(r)
                        held.append(row if payloads else (*row[:-1], None))
                        size += 500 + (len(r.block) if payloads else 0)
                        if size >= 8 << 20:
                            yield pd.DataFrame(held, columns=names).astype({"payload_bytes": "Int64"})
                            held, size = [], 0
                    yield pd.DataFrame(held, columns=names).astype({"payload_bytes": "Int64"})

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInPandas(read, RECORD_SCHEMA)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and list each page's record."""
    pages = table(spark, folder, "pages")
    archives = write_archives(pages, "page_id", "url", "html", fresh_folder(spark, "warc"))
    number = "cast(nullif(substring_index({}, ':', -1), '') as bigint)"
    return read_archives(archives, payloads=False).selectExpr(
        number.format("record_id") + " as page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        number.format("refers_to") + " as refers_to",
    )
