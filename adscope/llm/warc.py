"""Web archives: writing pages as WARC files from many tasks, and reading them back.

Files are gzip members, one per record, in the order of page ids. The same pages
give the same bytes whichever executor writes them. A task writes under a
temporary name of its own; only files listed in the finished job's manifest are
renamed, so a lost executor or a task run twice leaves no partial or double file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.staging import stage
from adscope.session import checkpoint_root
from adscope.sources.tables import read_table

MANIFEST = "file string, temporary string, records long, bytes long"
RECORDS = "file string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the whole response, or a revisit that has only its headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', ''))}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, limit: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write the sorted pages of a partition, starting a new file when one is full."""
    where, path = fs.FileSystem.from_uri(folder)
    attempt, out, name, written, size, files = uuid4().hex, None, None, 0, 0, []
    where.create_dir(f"{path}/_temporary", recursive=True)

    def close() -> None:
        out.close()
        files.append((f"{name}.warc.gz", f"_temporary/{attempt}-{len(files)}", written, size))

    revisits, current, begun = {}, None, 0  # begun: files that start with a record of the current page
    for batch in batches:
        for i in range(len(batch)):
            page_id, url, html, digest, refers_to, is_page = (batch[c][i].as_py() for c in ("page_id", "url", "html", "digest", "refers_to", "is_page"))
            if page_id != current:
                revisits, current, begun = {}, page_id, 0
            if not is_page:
                revisits[digest] = refers_to
                continue
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = packer.compress(_record(page_id, url, (html or "").encode(), revisits.get(digest), date)) + packer.flush()
            if out is not None and size + len(member) > limit:
                close()
                out = None
            if out is None:
                name, written, size = f"pages-{'none' if page_id is None else f'{page_id:019d}'}-{begun:04d}", 0, 0
                begun += 1
                out = where.open_output_stream(f"{path}/_temporary/{attempt}-{len(files)}", compression=None)
            out.write(member)
            written, size = written + 1, size + len(member)
    if out is not None:
        close()
    if files:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], ["file", "temporary", "records", "bytes"])


def _commit(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give listed files their final names; a file that already has it was committed by an earlier attempt."""
    where, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for file, temporary in zip(batch["file"].to_pylist(), batch["temporary"].to_pylist()):
            if where.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                if where.get_file_info(f"{path}/{file}").type != fs.FileType.NotFound:
                    raise ValueError(f"{file} is there already")
                where.move(f"{path}/{temporary}", f"{path}/{file}")
        yield batch


def write_warc(pages: DataFrame, folder: str, least: int = 0, limit: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at least
    `least` bytes, the page with the smallest id is a response and the others are
    revisits of it; smaller payloads are always responses. Files hold up to `limit`
    compressed bytes, or one record. `folder` is a URI on storage that all executors
    share. Rows that repeat a page are records of their own; a page without an id
    is a response. No pages give no files.

    Returns the manifest, one row per file: `file`, `temporary`, `records`, `bytes`.
    It is also written to `<folder>/_manifest`, last of all: without it the archive
    isn't complete.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    known = rows.where((F.coalesce(F.octet_length("html"), F.lit(0)) >= least) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(first, "digest").where("page_id != refers_to").distinct()
    text = F.lit(None).cast("string")
    merged = rows.select("*", F.lit(None).cast("long").alias("refers_to"), F.lit(True).alias("is_page")).union(
        revisits.select("page_id", text, text, "digest", "refers_to", F.lit(False)))
    merged = merged.repartitionByRange("page_id").sortWithinPartitions("page_id", "is_page", "digest", "url")
    files = stage(merged.mapInArrow(lambda it: _write(it, folder, limit, date), MANIFEST))
    files.mapInArrow(lambda it: _commit(it, folder), MANIFEST).write.parquet(f"{folder}/_manifest")
    return files.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/_manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    where, path = fs.FileSystem.from_uri(folder)
    names = ["file", "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def page(uri: str | None) -> int | None:
        return int(uri[10:-1]) if uri and uri != "<urn:page:>" else None

    for batch in batches:
        for file in batch["file"].to_pylist():
            with where.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                rows, held = [], 0
                while line := stream.readline():
                    if line != b"WARC/1.1\r\n":
                        raise ValueError(f"{file}: a record begins with {line[:40]!r}")
                    head = {}
                    while (line := stream.readline().decode().rstrip("\r\n")):
                        key, _, value = line.partition(": ")
                        head[key] = value
                    block = stream.read(int(head["Content-Length"]))
                    stream.read(4)
                    if f"sha1:{_digest(block)}" != head["WARC-Block-Digest"]:
                        raise ValueError(f"{file}: {head['WARC-Record-ID']} is damaged")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    html = payload.decode() if head["WARC-Type"] == "response" else None
                    rows.append((file, page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], page(head.get("WARC-Refers-To")),
                                 int(http.rpartition(b" ")[2]), head["WARC-Payload-Digest"][5:], html))
                    held += len(block)
                    if held > 4 << 20:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a finished archive; revisits have the size and digest of the payload they stand for, and no html."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(lambda it: _read(it, folder), RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the `pages` table in the session's shared folder, and list the records found there."""
    shared = checkpoint_root(spark)
    folder = f"{shared if ':' in shared else f'file://{shared}'}/warc-{uuid4().hex}"
    write_warc(read_table(spark, root, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
