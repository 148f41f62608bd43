"""WARC archives with an index that is written first-hand and read first.

Every task appends its pages to one archive of gzip members and returns an index row per
record: file, offset, length, URL and digest.  To read, records are picked from the index
alone; each task then gets them in the order of their place, joins ranges that lie close
together and fetches each joined range with a single read.

Archives are written through Arrow's file systems, so the folder may be in any store that
they and Spark reach.  A task that runs again writes a file of another name, and only the
rows of the run that counts reach the index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.workspace import checkpointed, new_folder

#: Ranges with a gap below ``GAP`` bytes are read together, up to ``READ`` bytes at once.
GAP, READ = 64 << 10, 8 << 20
#: Bytes of records that one task reads, on average.
TASK = 16 << 20
_DATE = "2025-01-01T00:00:00Z"
_INDEX = "page_id bigint, url string, payload_digest string, file string, offset bigint, length bigint"
_RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _line(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str = _DATE) -> tuple[bytes, str]:
    """A record as one gzip member, and its payload's digest; ``refers_to`` makes it a revisit without payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {_line(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush(), digest


def parse(member: bytes) -> tuple:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload`` of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    page, refers = (fields.get(name, "<urn:page:>")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return int(page) if page else None, fields["WARC-Target-URI"], size, fields["WARC-Payload-Digest"][5:], fields["WARC-Type"], int(refers) if refers else None, payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``page_id, url, html`` to archives under ``folder`` and returns the index.

    A null html is an empty payload and a null URL an empty one.  Of pages with equal
    payloads, the rows with the largest ``page_id`` are responses and the others revisits of
    it; null ids count as smaller than all others.  The index is stored beside the archives.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    shared = rows.groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select(F.col("sha1").alias("of"), "last")
    rows = rows.join(checkpointed(shared, "equal-payloads"), F.col("sha1") == F.col("of"), "left")
    rows = rows.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            found = []
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                member, digest = record(page_id, url, html.encode(), refers_to)
                out.write(member)
                found.append((page_id, url, digest, name, offset, len(member)))
                offset += len(member)
            yield _batch(found, _INDEX)
        if out:
            out.close()

    rows.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the index rows given, read by joined byte ranges; no other part of the archives is touched.

    The number of tasks follows the length of the records, as the index itself is small.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start, end, places in _ranges(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")))):
                with store.open_input_file(f"{root}/{file}") as archive:
                    data = archive.read_at(end - start, start)
                yield _batch([parse(data[offset - start : offset - start + length]) for offset, length in places], _RECORDS)

    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, _RECORDS)


def _ranges(rows) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Joins places in ascending order: file, first and last byte, and the places in between."""
    now = None
    for file, offset, length in rows:
        if now and now[0] == file and offset - now[2] <= GAP and offset + length - now[1] <= READ:
            now[3].append((offset, length))
            now = file, now[1], max(now[2], offset + length), now[3]
        else:
            if now:
                yield now
            now = (file, offset, offset + length, [(offset, length)])
    if now:
        yield now


def pages_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the whole ``pages`` table and reads every record back."""
    folder = new_folder(spark, "warc")
    return read_records(write_archives(read(spark, data_dir, "pages"), folder), folder).drop("payload", "url")
