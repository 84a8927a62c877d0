"""Write web pages to WARC archives and read archives of any size in parallel.

Tasks open the archives directly through ``pyarrow.fs``, so the archives must be on a file system
that both Spark and Arrow support, such as a shared mount, HDFS or S3.
"""

import base64
import contextlib
import functools
import io
import itertools
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm import frames, warc_format
from beatwatch.llm.chunks import (
    CHUNK_BYTES,
    to_arrow_batches,
    iter_rows,
    iter_text_chunks,
)
from beatwatch.operators.batches import Batches
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.session import cores
from beatwatch.sources.files import (
    resolve_arrow_filesystem,
    list_names,
    qualify_path,
    write_text,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The ``record_type`` assigned to an unreadable byte range.
DAMAGED_RECORD_TYPE = "damaged"

# Approximate maximum input per task, which also bounds how much is reread when a task fails.
_TASK_BYTES = 2**27

_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the archives written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and its duplicates as revisit records. Null ids sort lowest, and
    rows tied for the largest id are all responses. Null html becomes an empty payload, a null URL
    becomes ``about:blank``, and whitespace and non-ASCII characters in URLs are percent-encoded.
    Empty input produces a folder with no archives.

    The folder must be new or empty. Each partition is written to a temporary file and renamed to
    its archive name on completion; a retried task overwrites its own archive.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        frames.text_or_empty("html").cast("binary").alias("text"),
    ).withColumn("sha1", unhex(F.sha1("text")))
    originals_df = (
        hashed_df.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "sha1", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = functools.partial(
        _write_archive, qualify_path(spark, folder), date
    )
    archives = checkpoint_with_stats(
        join_lookup(hashed_df, originals_df, ["sha1"])
        .select("page_id", "url", "text", "sha1", "original_id", "original_url")
        .mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )
    write_text(spark, f"{folder}/_SUCCESS", "")
    return archives.frame


def read_records(
    spark: SparkSession, path: str, split_bytes: int = 2**23, strict: bool = True
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at a path, in parallel byte-range splits.

    ``fields`` holds the headers, keyed by lowercase name. A revisit record has no ``payload`` and
    reports the size and digest of the original. For all other records, both are computed from the
    payload after decoding any chunked transfer encoding.

    In ``strict`` mode, unreadable bytes or a payload SHA-1 mismatch fail the read. Otherwise each
    produces a ``DAMAGED_RECORD_TYPE`` row, whose ``fields`` contain the ``reason`` and the number
    of ``bytes`` skipped, and reading continues.
    """
    if split_bytes < 1:
        raise ValueError("A split needs at least one byte")
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    splits = checkpoint_with_stats(
        files_df.where("length > 0")
        .withColumn("start", expr(f"explode(sequence(0L, length - 1, {split_bytes}L))"))
        .selectExpr(
            "path", "length", "start", f"least(start + {split_bytes}, length) AS stop"
        ),
        bytes=expr("coalesce(sum(stop - start), 0)"),
    )
    min_tasks = -(-splits.stats["bytes"] // _TASK_BYTES)
    num_tasks = min(
        splits.rows, max(min_tasks, frames.get_shuffle_partitions(spark), cores(spark))
    )
    partitioned_df = splits.frame.repartitionByRange(max(1, num_tasks), "path", "start")
    return partitioned_df.mapInArrow(
        functools.partial(_read_splits, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, path: str, split_bytes: int = 2**23) -> DataFrame:
    """Read records written by ``write_pages``, including their ``page_id`` and ``refers_to`` id."""
    return read_records(spark, path, split_bytes).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "string(payload) AS html",
    )


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    rows = iter_rows(iter_text_chunks(batches))
    first_row = next(rows, None)
    if first_row is None:
        return
    filesystem, path = resolve_arrow_filesystem(folder)
    filesystem.create_dir(path)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_name = f".{uuid.uuid4().hex}"
    record_count = bytes_written = 0
    try:
        with filesystem.open_output_stream(
            f"{path}/{temp_name}", None, CHUNK_BYTES
        ) as archive:
            for row in itertools.chain([first_row], rows):
                bytes_written += archive.write(_page_record(date, *row))
                record_count += 1
        filesystem.move(f"{path}/{temp_name}", f"{path}/{file_name}")
    finally:
        with contextlib.suppress(OSError):
            filesystem.delete_file(f"{path}/{temp_name}")
    yield from to_arrow_batches(
        [(f"{folder}/{file_name}", record_count, bytes_written)], _ARCHIVE_SCHEMA
    )


def _page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    digest = base64.b32encode(sha1).decode()

    def build_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.encode_header("HTTP/1.1 200 OK", http_fields)
    if original_id in (None, page_id):
        return warc_format.gzip_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id, original_url),
        "WARC-Refers-To-Target-URI": quote(original_url, string.punctuation),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return warc_format.gzip_record(fields, http_header)


def _read_splits(strict: bool, batches: Batches) -> Batches:
    def iter_record_rows() -> Iterator[tuple]:
        for archive, file_size, start, stop in iter_rows(batches):
            filesystem, path = resolve_arrow_filesystem(archive)
            with io.BufferedReader(
                filesystem.open_input_file(path), CHUNK_BYTES
            ) as reader:
                for record in warc_format.iter_records_in_range(
                    reader, file_size, start, stop
                ):
                    try:
                        row_values = _record_to_row(record)
                    except ValueError as error:
                        if strict:
                            raise ValueError(
                                f"{archive}, byte {record.offset}: {error}"
                            ) from None
                        error_fields = {
                            "reason": str(error),
                            "bytes": str(record.stop - record.offset),
                        }
                        row_values = DAMAGED_RECORD_TYPE, error_fields, None, None, None
                    yield archive, record.offset, *row_values

    return to_arrow_batches(
        iter_record_rows(), _RECORD_SCHEMA, lambda row: len(row[-1] or b"")
    )


def _record_to_row(record: warc_format.Record | warc_format.CorruptRange) -> tuple:
    if isinstance(record, warc_format.CorruptRange):
        raise ValueError("No valid record")
    record_type, (http_fields, body) = record.fields["warc-type"], record.http()
    declared_digest = _parse_payload_digest(record)
    if record_type == "revisit":
        length_match = re.fullmatch(
            r"[0-9]{1,18}", http_fields.get("content-length", "")
        )
        return (
            record_type,
            record.fields,
            int(length_match[0]) if length_match else None,
            declared_digest,
            None,
        )
    is_chunked = "chunked" in http_fields.get("transfer-encoding", "").lower()
    payload = warc_format.decode_chunked(body) if is_chunked else body
    digest = warc_format.sha1_base32(payload)
    # Partial records may carry the full payload's digest, and some crawlers hash the chunked body.
    is_partial = (
        "warc-truncated" in record.fields or "warc-segment-number" in record.fields
    )
    if (
        not is_partial
        and declared_digest not in (None, digest)
        and declared_digest != warc_format.sha1_base32(body)
    ):
        raise ValueError("The payload does not match its digest")
    return record_type, record.fields, len(payload), digest, payload


def _parse_payload_digest(record: warc_format.Record) -> str | None:
    """Return the header's payload SHA-1 as base32, or None unless it is valid base32 or hex."""
    declared_digest = record.fields.get("warc-payload-digest", "").upper()
    match = re.fullmatch(r"SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", declared_digest)
    return match and (match[1] or base64.b32encode(bytes.fromhex(match[2])).decode())
