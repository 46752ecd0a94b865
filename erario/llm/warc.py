"""Write pages to compressed WARC archives, and read archives of any size in parallel.

Tasks access the files through Arrow file systems, which support local and mounted folders, HDFS, S3,
GCS and Azure.
"""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.files import create_folder
from erario.llm.batches import CHUNK_BYTES, Columns, map_batches
from erario.llm.staging import locate_in_task, workspace
from erario.llm.warc_records import (
    ArchiveReader,
    WarcRecord,
    compress_record,
    format_headers,
    parse_headers,
)
from erario.operators.groups import join_group_summary

SPLIT_BYTES = 4 << 20
DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"

_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "length": "long",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "url": "string",
    "date": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def _make_record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid4().urn}>" if page_id is None else f"<{_PAGE_URN}{page_id}>"


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_warc``; return null for any other id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": _make_record_id(page["refers_to"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_head = format_headers("HTTP/1.1 200 OK", http_headers)
    return compress_record(
        headers, http_head if is_revisit else http_head + page["payload"]
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[Columns]:
    """Write a partition's pages to a hidden temporary file, then rename it so that task retries leave one archive."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, root = locate_in_task(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        for batch in chain([first_batch], batches):
            n_records += len(batch)
            for page in batch.to_struct_array():
                archive.write(_build_page_record(page.as_py(), date))
    filesystem.move(
        temp_path, f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield {"n_records": [n_records]}


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to archives in a new folder, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a response,
    and its duplicates are revisits that refer to it. Rows that share that id, and rows with a null id, are responses.
    A null html becomes an empty payload and a null URL becomes ``about:blank``. Characters that are invalid
    in a header are percent-encoded. Other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=create_folder(spark, folder), date=timestamp
    )
    with workspace(spark) as stage:
        refers_to = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
        records = join_group_summary(df, stage(duplicates), ["digest"]).withColumn(
            "refers_to", refers_to
        )
        return (
            map_batches(records, write_partition, "n_records long")
            .agg(F.sum("n_records"))
            .first()[0]
            or 0
        )


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_headers(record.block) if is_http else ({}, record.block)
    )
    row = {
        "path": path,
        "offset": record.start,
        "length": record.stop - record.start,
        "record_type": headers.get("warc-type") if headers else DAMAGED,
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
    }
    if row["record_type"] == "revisit":
        length_match = re.fullmatch(
            r"[0-9]{1,18}", http_headers.get("content-length", "")
        )
        row.update(
            payload_bytes=length_match and int(length_match[0]),
            payload_digest=headers.get("warc-payload-digest"),
        )
    elif headers:
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        row.update(payload_bytes=len(payload), payload_digest=digest, payload=payload)
    return row


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = locate_in_task(split["path"])
        with filesystem.open_input_file(path) as file:
            for record in ArchiveReader(file).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_record_to_row(split["path"], record))
                if (
                    buffered_bytes := buffered_bytes
                    + len(record.block)
                    + record.stop
                    - record.start
                ) >= CHUNK_BYTES:
                    yield {
                        name: [row.get(name) for row in rows]
                        for name in _RECORD_COLUMNS
                    }
                    rows, buffered_bytes = [], 0
    yield {name: [row.get(name) for row in rows] for name in _RECORD_COLUMNS}


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one row per record, using byte-range splits and no index.

    A task scans its split for the gzip magic number, validates each candidate by decoding it, and reads the
    records that start in the split. ``split_bytes`` affects only performance, never the result. ``payload``
    excludes the HTTP headers, and the size and digest are computed from it. A revisit has no payload and
    reports its declared size and digest. Each unparseable byte range produces one row of type ``damaged``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .filter(F.col("length") > 0)
    )
    split_starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    # Set the partition count explicitly, or Spark would coalesce these tiny rows into one task.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    splits = files.select("path", F.explode(split_starts).alias("start")).repartition(
        n_partitions, "path", "start"
    )
    ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_batches(splits, partial(_read_splits, split_bytes=split_bytes), ddl)
