"""Test WARC write/read round trips. The pages and the corruption are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from beatwatch.llm import queries, statements, warc, warc_format
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import generate_text, create_df, run_sql

EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (4, "http://a.example/é b\r\nWARC-Type: forged", "<p>same</p>"),
    (4, "http://a.example/", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (5, "http://b.example/", None),
    (6, "", ""),
    (-7, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08 \U0001f6a8\r\n\r\n"),
    (8, "http://d.example/", generate_text(1, 200_000)),
]


def create_pages_df(spark, rows):
    df = create_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(dict.fromkeys(["text", "sha1", "copies"], lit("extra")))


def read_in_byte_ranges(archive, split_bytes):
    return [
        record
        for start in range(0, len(archive), split_bytes)
        for record in warc_format.iter_records_in_range(
            io.BytesIO(archive),
            len(archive),
            start,
            min(start + split_bytes, len(archive)),
        )
    ]


def build_archive(blocks):
    return b"".join(
        warc_format.gzip_record({"WARC-Type": "resource"}, block) for block in blocks
    )


@pytest.mark.parametrize("width", [1, 2, 97, 20_000, 10**6])
def test_range_reads_return_each_record_once_with_nested_archive(width):
    rng = random.Random(1)
    nested_archive = build_archive([rng.randbytes(500) for _ in range(5)])
    blocks = [b"", b"\x1f\x8b\x08" * 9, rng.randbytes(20_000) + nested_archive, b"last"]
    raw_records = (gzip.decompress(build_archive([block])) for block in blocks)
    archive = b"".join(gzip.compress(record, compresslevel=0) for record in raw_records)
    assert nested_archive in archive
    assert [record.block for record in read_in_byte_ranges(archive, width)] == blocks


@pytest.mark.parametrize("width", [50, 1000, 10**6])
def test_reports_corruption_exactly_once(width):
    archive = build_archive(generate_text(seed, 30).encode() for seed in range(12))
    for corrupted in (
        archive[:-5],
        archive[:1000] + b"?" + archive[1000:],
        b"?" + archive,
    ):
        entries = read_in_byte_ranges(corrupted, width)
        assert (
            sum(isinstance(entry, warc_format.CorruptRange) for entry in entries) == 1
        )


@pytest.mark.parametrize("seed", range(6))
def test_range_reads_cover_each_byte_of_corrupt_archive_once(seed):
    rng = random.Random(seed)
    archive = bytearray(
        build_archive(rng.randbytes(rng.randrange(9000)) for _ in range(90))
    )
    for offset in rng.sample(range(len(archive)), 1 + seed):
        archive[offset : offset + 12] = bytes(12)
    entries = read_in_byte_ranges(archive, len(archive))
    assert [0, *(entry.stop for entry in entries)] == [
        *(e.offset for e in entries),
        len(archive),
    ]
    assert all(
        read_in_byte_ranges(archive, width) == entries
        for width in (997, 30_000, 150_000)
    )


def test_lenient_read_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    first, middle, last = (
        build_archive([block]) for block in (b"first", b"broken", b"last")
    )
    fields = {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:" + "A" * 32}
    bad_digest_record = warc_format.gzip_record(fields, b"forged")
    (tmp_path / "crawl.warc.gz").write_bytes(
        first + middle[:-9] + bad_digest_record + last
    )

    actual = (
        warc.read_records(spark, str(tmp_path), 40, strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in actual] == [b"first", None, None, b"last"]
    corrupt_sizes = [
        int(row.fields["bytes"])
        for row in actual
        if row.record_type == warc.DAMAGED_RECORD_TYPE
    ]
    assert corrupt_sizes == [len(middle) - 9, len(bad_digest_record)]
    with pytest.raises(PythonException, match=f"byte {len(first)}: No valid record"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_accepts_format_variations_from_other_crawlers(spark, tmp_path):
    page = b"<p>hello</p>"
    chunks = b"3;x=y\r\n<p>\r\n9\r\nhello</p>\r\n0\r\n\r\n"
    plain_header = b"HTTP/1.1 200 OK\r\n\r\n"
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    digest = warc_format.sha1_base32(page)

    def build_record(
        block, payload_digest=digest, record_type="response", extra_headers=""
    ):
        header = (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nContent-Type:\r\n\tapplication/http\r\n{extra_headers}"
            f"WARC-Payload-Digest: sha1:{payload_digest}\r\nContent-Length: {len(block):09}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    records = [
        build_record(b"HTTP/1.0 200 OK\nServer: old\n\n" + page),
        build_record(plain_header + page, hashlib.sha1(page).hexdigest()),
        build_record(chunked_header + chunks),
        build_record(chunked_header + chunks, warc_format.sha1_base32(chunks)),
        build_record(chunked_header + page),
        build_record(
            plain_header + page[:4], extra_headers="WARC-Truncated: length\r\n"
        ),
        build_record(
            b"HTTP/1.1 200 OK\r\nContent-Length: 12, 12\r\n\r\n", record_type="revisit"
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    actual = warc.read_records(spark, str(tmp_path), 300).orderBy("offset").collect()
    assert [row.payload for row in actual] == [page] * 5 + [page[:4], None]
    assert (actual[-1].payload_bytes, actual[-1].payload_digest) == (None, digest)


def test_sample_matches_reference_sql(spark, small_data, sample):
    expected = run_sql(statements.ARCHIVED_PAGES, pages=sample("pages"))
    assert_same_table(queries.archived_pages(spark, small_data), expected)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_scale):
    input_df = create_pages_df(spark, EDGE_CASE_PAGES)
    output_dir = tmp_path / "an archive 100%"
    manifest = warc.write_pages(input_df, str(output_dir)).collect()
    result_df = warc.read_pages(spark, str(output_dir), split_bytes=50_000)
    assert_same_table(
        result_df.drop("url", "html"),
        run_sql(statements.ARCHIVED_PAGES, pages=input_df),
    )
    responses = (
        result_df.filter("record_type = 'response'").select("page_id", "html").collect()
    )
    assert_same_rows(
        responses,
        [(id, html) for id, _, html in EDGE_CASE_PAGES if id not in (1, 2, 5)],
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: ")
        == sum(row.records for row in manifest)
        == len(EDGE_CASE_PAGES)
    )
    headers = [
        row.fields for row in warc.read_records(spark, str(output_dir)).collect()
    ]
    targets = {
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    }
    assert len(targets) == 2 and targets <= {
        fields["warc-record-id"] for fields in headers
    }


def test_small_payloads_skip_deduplication_and_null_id_sorts_lowest(spark, tmp_path):
    rows = [
        (id, "http://a.example/", html) for id in (None, -1) for html in ("a", "ab")
    ]
    warc.write_pages(create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=2)
    result_df = warc.read_pages(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_same_rows(
        result_df.collect(),
        [(None, 1, None), (None, 2, -1), (-1, 1, None), (-1, 2, None)],
    )


def test_empty_input_writes_no_archive_and_reused_directory_is_rejected(
    spark, tmp_path
):
    assert warc.write_pages(create_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert warc.read_pages(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_pages(create_pages_df(spark, EDGE_CASE_PAGES), str(tmp_path))
    assert not list(Path(tmp_path).glob("*.warc.gz"))


def test_read_parallelism_scales_with_archive_size(spark, tmp_path, monkeypatch):
    input_df = spark.range(400).selectExpr(
        "id AS page_id", "NULL AS url", "string(id) AS html"
    )
    [archive] = warc.write_pages(input_df.coalesce(1), str(tmp_path)).collect()
    min_partitions = 2 * spark.sparkContext.defaultParallelism + 4
    monkeypatch.setattr(warc, "_TASK_BYTES", archive.bytes // min_partitions)
    result_df = warc.read_pages(spark, str(tmp_path), split_bytes=500)
    page_ids, partition_ids = zip(
        *result_df.selectExpr("page_id", "spark_partition_id()").collect()
    )
    assert (
        sorted(page_ids) == list(range(400))
        and len(set(partition_ids)) >= min_partitions
    )
