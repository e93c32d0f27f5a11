"""Write web pages as WARC archives and read them back, a chunk of payload at a time.

Pages become rows of (record, chunk number, bytes), so a task that writes or reads an
archive holds one chunk of a payload, not the whole of it. The reader carries the SHA-256
digest along: each chunk row has the digest of the payload up to its end, and the last
one that of the record.

Of records with equal payloads of at least `REVISIT_BYTES`, the one with the smallest page
id is stored as a response; the others are revisits that name it and hold no payload.
Rows that repeat that smallest page id are responses too. Records without an id are
stored as responses. A null payload is empty, a null url is left out of the header, and
a table without rows makes no archives.

Archives are written through pyarrow, so the folder must be one that it can open on every
machine. A task that is repeated writes new archives, and the returned list names those
of the attempt that succeeded.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.storage import written
from mailflow.sources.workspace import new_work_dir

CHUNK_BYTES = 1 << 20
REVISIT_BYTES = 100
#: A task begins a new archive when its current one is longer.
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,"
    " chunk bigint, last boolean, data binary, digest string"
)


def page_records(pages: DataFrame) -> DataFrame:
    """One record per page: its payload, digest and the record it repeats, if any."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url"), payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "digest": F.sha2("payload", 256)}
    )
    first = (
        records.filter((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
        .select("digest", "first_id")
    )
    revisit = F.col("page_id") > F.col("first_id")
    return records.join(first, "digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "digest", F.when(revisit, F.col("first_id")).alias("refers_to")
    )


def payload_chunks(records: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """Rows of at most `size` bytes of payload, the chunks of a record in order one after another.

    An empty payload and a revisit are one chunk without bytes.
    """
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    chunks = F.greatest(F.lit(1), F.ceil(stored / size)).cast("int")
    return (
        records.withColumn("stored_bytes", stored)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("data", F.when(F.col("stored_bytes") > 0, F.substring("payload", F.col("chunk") * size + 1, F.lit(size))).otherwise(F.lit(b"")))
        .drop("payload")
    )


def _header(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": row["url"] and " ".join(row["url"].split()),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Page-ID": row["page_id"],
        "Page-Refers-To": row["refers_to"],
        "Page-Payload-Length": row["payload_bytes"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["stored_bytes"],
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode()


def _archive_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        out, names = None, []
        for batch in batches:
            about = batch.drop_columns(["data"]).to_pylist()
            for row, data in zip(about, batch.column("data"), strict=True):
                if row["chunk"] == 0:
                    if out is not None:
                        out.write(b"\r\n\r\n")
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        store.create_dir(path)
                        names.append(f"{uuid.uuid4().hex}.warc")
                        out = store.open_output_stream(f"{path}/{names[-1]}")
                    out.write(_header(row))
                out.write(data.as_buffer())
        if out is not None:
            out.write(b"\r\n\r\n")
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{folder}/{n}" for n in names], pa.string())})

    return write


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the records of `page_records` to WARC files; returns their paths."""
    return written(payload_chunks(records).mapInArrow(_archive_writer(folder), "archive string"), "archives")


def _records(source) -> Iterator[dict]:
    """Chunk rows of an open archive."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        number = {k: int(v) for k, v in fields.items() if k.startswith("page-")}
        row = {
            "page_id": number.get("page-id"),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": number.get("page-refers-to"),
            "payload_bytes": number["page-payload-length"],
        }
        left, digest, chunk = int(fields["content-length"]), hashlib.sha256(), 0
        stated = fields["warc-payload-digest"].partition(":")[2]
        while True:
            data = source.read(min(left, CHUNK_BYTES))
            if len(data) < min(left, CHUNK_BYTES):
                raise ValueError("the archive ends within a record")
            left -= len(data)
            digest.update(data)
            so_far = digest.hexdigest() if row["record_type"] == "response" else stated
            if not left and so_far != stated:
                raise ValueError(f"payload of page {row['page_id']} doesn't match its digest")
            yield row | {"chunk": chunk, "last": not left, "data": data, "digest": so_far}
            chunk += 1
            if not left:
                break
        source.read(4)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CHUNKS.split(",")])
    for name in (name for batch in batches for name in batch.column("archive").to_pylist()):
        store, path = fs.FileSystem.from_uri(name)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(path), CHUNK_BYTES) as source:
            for row in _records(source):
                rows.append(row)
                size += len(row["data"])
                if size >= 4 * CHUNK_BYTES or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of the archives: every record's chunks with the digest up to each."""
    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(_read_archives, CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return each page's record."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    archives = write_archives(page_records(pages), new_work_dir(spark, "warc"))
    return read_archives(archives).filter("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
