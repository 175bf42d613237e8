"""WARC archives: one gzip member per record, written and read record by record.

Tasks write and read whole files in a folder that all executors share. Reading keeps one
record in memory: it inflates the file piece by piece, takes as many bytes as the header
states and compares digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bilby.session import materialize, scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A task starts a new file beyond this size, so that reading can be shared out.
FILE_BYTES = 128 << 20
CHUNK = 1 << 20
BATCH_BYTES = 8 << 20
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string, verified boolean")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with a response, or with a revisit if ``refers_to`` is set.

    A revisit has the HTTP header only, which still states the length of the payload.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode("utf-8", "surrogatepass")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a file, one at a time."""
    data, unpacker, parts = file.read(CHUNK), zlib.decompressobj(31), []
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or file.read(CHUNK)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple:
    """A record's fields in the order of ``RECORDS``."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    length = int(fields["Content-Length"])
    block = rest[:length]
    if len(block) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} is not as long as it states")
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = fields["WARC-Type"] == "response"
    verified = digest(block) == fields["WARC-Block-Digest"].removeprefix("sha1:") and (not full or digest(payload) == stated)
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            payload if full else None, int(re.search(rb"Content-Length: (\d+)", http)[1]), stated, verified)


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest ``page_id`` of those with the same ``html``, null for that page.

    Pages of fewer than ``min_bytes`` bytes refer to none. Null ``html`` counts as empty.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("_digest", F.sha1("html"))
    repeated = materialize(keyed.filter(F.octet_length("html") >= min_bytes).groupBy("_digest")
                           .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated")
    return keyed.join(repeated, "_digest", "left").select("page_id", "url", "html", F.when(
        ~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` rows to ``*.warc.gz`` files in ``folder``.

    Returns the ``path`` and number of ``records`` of each file. A repeated task writes new
    files, and only those of the attempt that succeeded are listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, out, n = None, None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, n = f"part-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to, date))
                n += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})
    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the files in column ``path``; ``verified`` says whether all digests agree."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("verified", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for member in members(file):
                        rows.append(parse(member))
                        size += len(member)
                        if size >= BATCH_BYTES:
                            yield pack(rows)
                            rows, size = [], 0
                    if rows:
                        yield pack(rows)
    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive all pages in the shared scratch folder and read them back."""
    folder = scratch_path(pages.sparkSession, "warc")
    return read_archives(write_archives(with_originals(pages, min_bytes), folder))
