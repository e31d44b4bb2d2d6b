"""Web archives (WARC) written and read in chunks.

Tasks write their pages as records of gzip-compressed archives on shared storage, and
report the archives they finished; a lost attempt leaves a file that nobody reads.  A page
whose payload another page has too becomes a ``revisit`` that refers to it.

Reading gives a table of chunks: record, chunk number, bytes, and the digest of the payload
so far.  No payload is ever held whole, however large it is.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import corpus_table, stored
from starhouse.session import fresh_folder

#: Payloads below this size are always written in full.
MIN_SHARED_BYTES = 100
CHUNK_BYTES = 1 << 20
#: A task goes on to another archive when one has this size.
ARCHIVE_BYTES = 1 << 28
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, records long"
CHUNKS = ("record_id long, record_type string, refers_to long, chunk_no int, data binary, "
          "payload_bytes long, payload_digest string, is_last boolean")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path; local paths also as ``file:`` addresses."""
    if match := re.match(r"(?:file:/*)?/", path):
        return fs.LocalFileSystem(), "/" + path[match.end():]
    return fs.FileSystem.from_uri(path)


def record_head(page: dict, written: str) -> bytes:
    """Everything before the payload: the headers of the record and of its HTTP response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
            "WARC-Date": written, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else "", "WARC-Profile": IDENTICAL if revisit else "",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else page["size"])}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v != "") + "\r\n").encode() + http


def write_record(out, page: dict, payload: memoryview, written: str) -> None:
    """One record as a gzip member of its own."""
    squeeze = zlib.compressobj(1, wbits=31)
    out.write(squeeze.compress(record_head(page, written)))
    if page["refers_to"] is None:
        for k in range(0, len(payload), CHUNK_BYTES):
            out.write(squeeze.compress(payload[k:k + CHUNK_BYTES]))
    out.write(squeeze.compress(b"\r\n\r\n") + squeeze.flush())


def with_repeats(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with size, digest and ``refers_to``, the smallest page with the same payload."""
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sized = pages.select("page_id", "url", html.alias("html")).select(
        "*", F.octet_length("html").cast("long").alias("size"), F.sha2("html", 256).alias("digest"))
    shared = stored(sized.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("digest", "first"), "repeated-payloads")
    return sized.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (page_id, url, html) as archives in ``folder``, which all executors must reach.

    Returns one row per archive, once they are written.  A NULL text is an empty payload, and
    control characters in a URL are written as ``%`` codes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, base = open_store(folder)
        out, path, done, records = None, "", [], 0
        for batch in batches:
            payloads = batch["html"]
            for k, page in enumerate(batch.drop_columns(["html"]).to_pylist()):
                if out is None:
                    store.create_dir(base, recursive=True)
                    path = f"{base}/pages-{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(path, compression=None), 0
                write_record(out, page, memoryview(payloads[k].as_buffer()), written)
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out, done = None, [*done, (path, records)]
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_pydict({"path": pa.array([p for p, _ in done], pa.string()),
                                          "records": pa.array([n for _, n in done], pa.int64())})

    ready = with_repeats(pages).select("page_id", "url", "html", "size", "digest", "refers_to")
    return stored(ready.mapInArrow(write, ARCHIVES), "archives")


def header_lines(stream: BinaryIO) -> dict[str, str]:
    """Headers up to the empty line, by name in lower case."""
    lines = iter(stream.readline, b"\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.decode().partition(":") for line in lines)}


def page_number(uri: str | None) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">") if uri else ""
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def read_records(stream: BinaryIO, with_data: bool) -> Iterator[tuple]:
    """The rows of CHUNKS of one archive."""
    while stream.readline():
        record = header_lines(stream)
        start = stream.tell()
        stream.readline()  # the status line
        http = header_lines(stream)
        left = int(record["content-length"]) - (stream.tell() - start)
        known = page_number(record["warc-record-id"]), record["warc-type"], page_number(record.get("warc-refers-to"))
        if known[1] == "revisit":
            yield *known, 0, None, int(http["content-length"]), record["warc-payload-digest"].removeprefix("sha256:"), True
        else:
            digest, size, number = hashlib.sha256(), 0, 0
            while number == 0 or left:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError("an archive ends within a record")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                yield *known, number, data if with_data else None, size, digest.hexdigest(), not left
                number += 1
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of archives (path, records) as rows of CHUNKS.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to this chunk, so the last
    chunk has those of the whole.  A revisit has one row without data, with those of the
    payload it stands for.  ``with_data=False`` reads and digests, but leaves the bytes out."""

    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()])))
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = open_store(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in read_records(stream, with_data):
                        rows.append(row)
                        held += 200 + len(row[4] or b"")
                        if held >= 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

    # A count given in full is kept, however short the rows with the paths are: one task for each archive.
    spread = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return spread.mapInArrow(read, CHUNKS)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to archives and read back: size, digest, and which page a repeated payload refers to."""
    archives = write_archives(corpus_table(spark, data_dir, "pages"), fresh_folder(spark, "warc"))
    return read_chunks(archives, with_data=False).where("is_last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
