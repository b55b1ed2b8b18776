"""Web archives (WARC 1.1): writing pages with repeats as revisits, and reading archives one record at a time.

Each record is a gzip member of its own, so a file can be read from any record on. A page is a ``response``: an HTTP
head and the page's text as payload. Of pages with equal payloads of ``LEAST_REPEAT`` bytes or more, the one with the
smallest id is the response and the others are ``revisit`` records that refer to it; these have the HTTP head only,
which still states the payload's length.

A null text is an empty payload, a null URL becomes the record's own id. Rows with one id and payload are all responses.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import file_system, new_folder, short_batches, stored

LEAST_REPEAT = 100
CHUNK = 1 << 16
DATE = "2024-01-01T00:00:00Z"


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes = field(repr=False)

    @property
    def http(self) -> tuple[bytes, bytes]:
        """HTTP head and payload."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return head, payload


def write_record(f: BinaryIO, headers: dict[str, str], block: bytes) -> None:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    lines = {**headers, "WARC-Block-Digest": digest, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    f.write(packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush())


def read_records(f: BinaryIO) -> Iterator[Record]:
    """Records in order, decompressed as the file is read; a damaged record raises ``ValueError``.

    The content length says where a block ends; the block's and the payload's digests are checked.
    """
    waiting = f.read(CHUNK)
    while waiting:
        unpack = zlib.decompressobj(wbits=31)
        head, headers, block, length = b"", None, bytearray(), 0
        while not unpack.eof:
            if not waiting:
                raise ValueError("archive ends within a record")
            data = unpack.decompress(waiting)
            waiting = unpack.unused_data if unpack.eof else f.read(CHUNK)
            if headers is None:
                head += data
                top, found, data = head.partition(b"\r\n\r\n")
                if not found:
                    continue
                version, *lines = top.decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:40]!r}")
                headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                length = int(headers["Content-Length"])
            block += data
        if not waiting:
            waiting = f.read(CHUNK)
        if headers is None or bytes(block[length:]) != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        record = Record(headers, bytes(block[:length]))
        _verify(record)
        yield record


def _verify(record: Record) -> None:
    checks = {"WARC-Block-Digest": record.block}
    if record.headers.get("WARC-Type") == "response":
        checks["WARC-Payload-Digest"] = record.http[1]
    for name, data in checks.items():
        wanted = record.headers.get(name, "")
        if wanted.startswith("sha256:") and wanted[7:] != hashlib.sha256(data).hexdigest():
            raise ValueError(f"{name} of {record.headers.get('WARC-Record-ID')} doesn't match")


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def _head(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}".encode()


def write_pages(pages: DataFrame, date: str = DATE) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives; returns the list of files (path, records).

    Each task writes one archive under a name of its own and reports it when whole.
    """
    short_batches(pages.sparkSession)
    folder = new_folder(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    alike = rows.where(F.octet_length("html") >= LEAST_REPEAT).groupBy("digest")
    alike = alike.agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first != last")
    # Stored, so that the join can divide the pages of one payload among tasks.
    alike = stored(alike, folder, "alike")
    rows = rows.join(alike.select(F.col("digest").alias("__digest"), "first"), F.col("digest") == F.col("__digest"), "left")
    rows = rows.select("page_id", "url", "html", "digest", F.expr("if(page_id <=> first, null, first)").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
        system, path = file_system(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        n = 0
        with system.open_output_stream(path) as f:
            for batch in batches:
                for page_id, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                    headers = {
                        "WARC-Type": "response" if first is None else "revisit",
                        "WARC-Record-ID": _uri(page_id),
                        "WARC-Date": date,
                        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else _uri(page_id)[1:-1],
                        "WARC-Payload-Digest": f"sha256:{digest}",
                        "Content-Type": "application/http; msgtype=response",
                    }
                    if first is not None:
                        headers["WARC-Refers-To"] = _uri(first)
                        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    write_record(f, headers, _head(len(html)) + b"\r\n\r\n" + (html if first is None else b""))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [name], "records": [n]})

    return stored(rows.mapInArrow(write, "path string, records long"), folder, "list")


def read_pages(files: DataFrame) -> DataFrame:
    """A row for each record of the listed archives: its page, type, reference, payload, and the payload's full length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                system, path = file_system(name)
                with system.open_input_stream(path) as f:
                    for r in read_records(f):
                        head, payload = r.http
                        length = re.search(rb"\r\nContent-Length: (\d+)", head)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([_page(r.headers["WARC-Record-ID"])], pa.int64()),
                                pa.array([r.headers["WARC-Target-URI"]]),
                                pa.array([r.headers["WARC-Type"]]),
                                pa.array([_page(r.headers.get("WARC-Refers-To"))], pa.int64()),
                                pa.array([int(length[1]) if length else len(payload)], pa.int64()),
                                pa.array([r.headers["WARC-Payload-Digest"].removeprefix("sha256:")]),
                                pa.array([payload], pa.binary()),
                            ],
                            ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"],
                        )

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
