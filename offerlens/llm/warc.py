"""WARC archives written and read as streams of chunks.

Writing: every task appends records to archive files of its own, payloads in
slices, and reports the files it finished. Reading: every archive becomes rows
of (record, chunk number, bytes) with the SHA-1 and length of the payload so far, so
neither side holds a second copy of a record, however large. A payload that occurs more than once is
stored once; its other records are revisits that name it.

The reader also takes archives of other writers: gzip files of one member a record, records of
every type, folded head lines, and heads that say nothing of the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table, stored
from offerlens.session import broadcast_if_small, new_run_dir

CHUNK_BYTES = 1 << 20
FILE_BYTES = 64 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = "record string, type string, refers_to string, url string, chunk int, data binary, bytes_so_far long, sha1_so_far string, last boolean, digest string, payload_bytes long"


def _open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if re.match(r"file:/|/", path):
        return pyarrow.fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(path)


def _head(fields: dict[str, object]) -> bytes:
    lines = (f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode()


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _open_store(folder)
        store.create_dir(at, recursive=True)
        out, name, done = None, "", []
        for batch in batches:
            for i in range(batch.num_rows):
                record, url, sha1, keeper = (batch.column(c)[i].as_py() for c in (0, 1, 3, 4))
                body = batch.column(2)[i].as_buffer() or pa.py_buffer(b"")
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc"  # of this attempt alone
                    out = store.open_output_stream(f"{at}/{name}")
                again = keeper is not None and keeper != record
                fields = {
                    "WARC-Type": "revisit" if again else "response",
                    "WARC-Record-ID": f"<urn:page:{record}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
                    "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(sha1))}",
                    "WARC-Refers-To": f"<urn:page:{keeper}>" if again else None,
                    "WARC-Profile": _SAME if again else None,
                    "X-Payload-Length": body.size,
                    "Content-Type": "application/http;msgtype=response",
                    "Content-Length": len(_HTTP) + (0 if again else body.size),
                }
                out.write(_head(fields) + _HTTP)
                for start in range(0, 0 if again else body.size, CHUNK_BYTES):
                    out.write(body.slice(start, min(CHUNK_BYTES, body.size - start)))
                out.write(b"\r\n\r\n")
                if out.tell() >= FILE_BYTES:
                    out.close()
                    done.append(name)
                    out = None
        if out is not None:
            out.close()
            done.append(name)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x in done], pa.string())], names=["file"])

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Write one record per row into archives below ``folder``; return the finished files (``file``).

    ``folder`` must be reachable from every executor. Of rows with equal payloads, the
    one with the largest id is a response, the others are revisits of it. A null payload is
    empty. A null url leaves the target out. Rows that repeat with the largest id are all
    responses. Files of failed attempts stay behind but are in no result.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("record"),
        F.col(url_col).alias("url"),
        F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8").alias("body"),
        F.col(id_col).alias("id"),
    ).withColumn("sha1", F.sha1("body"))
    repeated = rows.groupBy("sha1").agg(F.max("id").cast("string").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    records = rows.join(broadcast_if_small(stored(repeated, "payloads")), "sha1", "left").select("record", "url", "body", "sha1", "keeper")
    return stored(records.mapInArrow(_writer(folder, date), "file string"), "archives")


def _open_archive(path: str) -> pa.NativeFile:
    """The archive's bytes, unpacked if they begin like a gzip file, whatever its name."""
    store, at = _open_store(path)
    with store.open_input_stream(at, compression=None) as raw:
        packed = raw.read(2) == b"\x1f\x8b"
    return store.open_input_stream(at, compression="gzip" if packed else None, buffer_size=None if packed else CHUNK_BYTES)


class _Bytes:
    """A stream read by lines and by pieces, none of them longer than asked for."""

    def __init__(self, raw: pa.NativeFile) -> None:
        self.raw, self.held = raw, b""

    def line(self, most: int = CHUNK_BYTES) -> bytes:
        """Up to and with the next line feed; empty at the end."""
        while (cut := self.held.find(b"\n", 0, most) + 1) == 0 and len(self.held) < most:
            if not (more := self.raw.read(1 << 16)):
                break
            self.held += more
        return self._cut(cut or most)

    def piece(self, most: int) -> bytes:
        """Some of the next bytes; empty at the end."""
        self.held = self.held or self.raw.read(most)
        return self._cut(most)

    def _cut(self, at: int) -> bytes:
        first, self.held = self.held[:at], self.held[at:]
        return first


def _record_head(source: _Bytes) -> dict[str, str]:
    """Fields of a record's head by lower-case name; a line that begins with a blank goes on with the last one."""
    fields, name = {}, ""
    while (text := source.line().decode("utf-8", "replace").rstrip("\r\n")) != "":
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _skip_http_head(source: _Bytes, left: int) -> int:
    """Pass over the HTTP head of a record of ``left`` bytes; return how many remain."""
    begins = True
    while left and (text := source.line(min(left, CHUNK_BYTES))):
        left -= len(text)
        if begins and not text.strip(b"\r\n"):
            break
        begins = text.endswith(b"\n")
    return left


def _read_file(path: str) -> Iterator[tuple]:
    with _open_archive(path) as raw:
        source = _Bytes(raw)
        while version := source.line():
            if not version.strip():
                continue
            fields = _record_head(source)
            if not version.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
                raise ValueError(f"{path} is no WARC archive, or damaged: a record begins with {version[:40]!r}")
            left = int(fields["content-length"])
            if fields.get("content-type", "").lower().startswith("application/http"):
                left = _skip_http_head(source, left)
            name, refers = (re.sub(r"^<(urn:page:)?|>$", "", fields[k]) if k in fields else None for k in ("warc-record-id", "warc-refers-to"))
            about = name, fields.get("warc-type"), refers, fields.get("warc-target-uri")
            said = fields["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in fields else None
            total = int(fields["x-payload-length"]) if "x-payload-length" in fields else None
            sha1, size, number = hashlib.sha1(), 0, 0
            while True:
                piece = source.piece(min(left, CHUNK_BYTES)) if left else b""
                if left and not piece:
                    raise EOFError(f"{path} ends inside record {name}")
                left -= len(piece)
                sha1.update(piece)
                size += len(piece)
                yield *about, number, piece, size, _base32(sha1.digest()), left == 0, said, total
                number += 1
                if not left:
                    break


def read_archives(files: DataFrame) -> DataFrame:
    """Rows of payload chunks from the archives listed in column ``file``.

    ``record``, ``type`` (response, revisit, request, warcinfo and so on), ``refers_to``, ``url``; ``chunk`` from 0,
    ``data``; length and base32 SHA-1 of the payload up to this chunk; ``last``; and what the record's head
    says of the full payload (``digest``, ``payload_bytes``; null if nothing). The payload is what follows the
    HTTP head, as it was sent, or the whole block of a record without one. An empty payload and a revisit
    have one empty chunk. A file that is no archive, or ends inside a record, fails the job.
    """
    schema = files.sparkSession.createDataFrame([], _CHUNKS).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in _read_file(path):
                    rows.append(row)
                    size += len(row[5])
                    if size >= 4 * CHUNK_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return files.repartition(max(1, files.count())).mapInArrow(scan, schema)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list each record with its payload's size and digest.

    Sizes and digests of responses are those of the bytes read, not of the record's head.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType
    ends = read_archives(write_archives(pages, new_run_dir(spark, "warc"))).where("last")
    own = F.col("type") == "response"
    return ends.select(
        F.col("record").cast(kind).alias("page_id"),
        F.when(own, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(own, F.col("sha1_so_far")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
