"""Web archives: one gzip member per record, written and read back in sequence."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.tables import salt, settle
from cairn.session import work_dir

CHUNK = 1 << 20
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
    "payload_digest string, verified boolean"
)
_ID = "<urn:page:{}>"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A record's headers, its block, and whether the block has the length and digest that the headers state."""

    headers: dict[str, str]
    block: bytes
    sound: bool


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit of page ``refers_to`` without.

    Either record's block has the page's HTTP headers, which state the length of
    the whole payload.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    if refers_to is None:
        block += payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        lines.append("WARC-Record-ID: " + _ID.format(page_id))
    if url is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.append("WARC-Refers-To: " + _ID.format(refers_to))
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive from start to end, holding one record at a time.

    A member is inflated piece by piece. Its headers end at the first blank line,
    and ``Content-Length`` frames the block. An archive that ends within a member,
    or a member without a record, raises ``ValueError``.
    """
    waiting = stream.read(CHUNK)
    while waiting:
        inflater, held, headers, length = zlib.decompressobj(31), bytearray(), None, 0
        while not inflater.eof:
            if not waiting:
                waiting = stream.read(CHUNK)
                if not waiting:
                    raise ValueError("the archive ends within a record")
            held += inflater.decompress(waiting, CHUNK)
            waiting = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            if headers is None and (end := held.find(b"\r\n\r\n")) >= 0:
                headers, length = _headers(bytes(held[:end])), 0
                length = int(headers.get("content-length", 0))
                del held[: end + 4]
        if headers is None:
            raise ValueError("a member holds no record")
        block = bytes(held[:length])
        framed = len(block) == length and held[length:] == b"\r\n\r\n"
        stated = headers.get("warc-block-digest", "").removeprefix("sha1:")
        yield Record(headers, block, framed and stated in ("", sha1_base32(block)))
        waiting = waiting or stream.read(CHUNK)


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload equals that of a page with a larger ``page_id``: ``page_id``, ``sha1`` and ``refers_to``.

    A payload's pages are counted in parts, so that no task holds all copies of a page.
    """
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.where(F.octet_length(content) >= least_bytes).select("page_id", F.sha1(content).alias("sha1"))
    rows = rows.groupBy("sha1", "page_id").agg(salt("page_id").alias("part"))
    newest = Window.partitionBy("sha1")
    parts = rows.groupBy("sha1", "part").agg(F.max("page_id").alias("top")).select(
        "sha1", "part", F.max("top").over(newest).alias("refers_to")
    )
    return rows.join(parts, ["sha1", "part"]).where("page_id < refers_to").select("page_id", "sha1", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write each page as a record, and return the archives that are complete: ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of
    at least ``least_bytes`` that with the largest ``page_id`` keeps its payload,
    and the others refer to it. A null ``html`` is an empty payload; rows that repeat
    a page's identifier and payload are written alike; a page without an identifier
    is always a response. Other columns are ignored.

    ``folder`` is one that all machines can write to. A task that runs again writes
    another file, and the returned list names only files of tasks that succeeded.
    """
    marked = pages.select(
        "page_id", "url", "html", F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")).alias("sha1")
    )
    # Always a sort-merge join: pages are then moved once, however few of them are repeated.
    joined = marked.join(repeated_payloads(pages, least_bytes).hint("merge"), ["page_id", "sha1"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc.gz"
        count, out = 0, None
        for rows in batches:
            for page_id, url, html, refers_to in zip(*(rows.column(i) for i in range(4)), strict=True):
                out = out or store.open_output_stream(path, compression=None)
                payload = (html.as_py() or "").encode()
                out.write(encode_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return settle(joined.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back: one row per record.

    ``archives`` has the ``path`` of each within the file system of ``folder``.
    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for
    a revisit), ``payload_bytes`` and ``payload_digest`` of the whole payload, and
    ``verified``: whether lengths and digests agree with what the headers state.
    """

    def number(value: str | None) -> int | None:
        return int(value.rpartition(":")[2].rstrip(">")) if value else None

    def parsed(record: Record) -> tuple:
        headers = record.headers
        head, _, payload = record.block.partition(b"\r\n\r\n")
        size = int(_headers(head).get("content-length", 0))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        sound, whole = record.sound, headers["warc-type"] != "revisit"
        if whole:
            sound = sound and len(payload) == size and sha1_base32(payload) == digest
        return (
            number(headers.get("warc-record-id")), headers.get("warc-target-uri"), headers["warc-type"],
            number(headers.get("warc-refers-to")), payload if whole else None, size, digest, sound,
        )

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        for paths in batches:
            for path in paths.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        held.append(parsed(record))
                        size += len(record.block)
                        if size > 16 * CHUNK or len(held) == 10_000:
                            yield batch(held)
                            held, size = [], 0
                if held:
                    yield batch(held)

    return archives.select("path").mapInArrow(run, RECORDS)


def archive_round_trip(spark: SparkSession, pages: DataFrame, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the cluster's shared folder and return the records read back from them."""
    folder = work_dir(spark, "warc")
    return read_archives(write_archives(pages, folder, date, least_bytes), folder)
