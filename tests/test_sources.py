"""Tests for table I/O, and for download parsing against a reference CSV parser."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    spark_partition_id,
    transform,
)

from beatwatch import schemas
from beatwatch.functions import csv_text
from beatwatch.sources import downloads, dumps, tables
from beatwatch.sources.batch_tables import BatchTable, KeyedTable
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import HEADER, make_download, frame, make_incident

KEY_VALUE_SCHEMA = schemas.struct(key=schemas.LONG, value=schemas.TEXT)
VALID_CSV_LINE = made_up.to_csv_text([make_incident()]).splitlines()[1]


def create_key_value_df(spark, *rows):
    return tables.create_small_frame(spark, rows, KEY_VALUE_SCHEMA)


def parse(spark, *files):
    return downloads.parse_downloads(frame(spark, files, schemas.DOWNLOADS))


def parse_csv_reference(text):
    """Parse CSV text into one list of values per record, or None where quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    is_valid = True
    is_empty = True
    position = 0
    while position <= len(text):
        character = text[position : position + 1]
        if state != "quoted" and text[position : position + 2] == "\r\n":
            position, character = position + 1, "\n"
        if character == "" or (character == "\n" and state != "quoted"):
            if not is_empty:
                records.append(
                    [*fields, field] if is_valid and state != "quoted" else None
                )
            fields = []
            field = ""
            state = "start"
            is_valid = True
            is_empty = True
        else:
            is_empty = False
            if state == "quoted":
                state, field = (
                    ("closed", field)
                    if character == '"'
                    else (state, field + character)
                )
            elif character == ",":
                fields = [*fields, field]
                field = ""
                state = "start"
            elif character == '"' and state in ("start", "closed"):
                field = field + '"' * (state == "closed")
                state = "quoted"
            else:
                is_valid = is_valid and state != "closed" and character != '"'
                field, state = field + character, "plain"
        position += 1
    return records


def test_csv_parsing_matches_reference_parser_on_random_text(spark):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        '","',
        "\n",
        "\r\n",
        "\r",
        "a",
        "bc",
        " ",
        "é",
        "\x85",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(20_000)]
    records_col = transform(
        csv_text.records(col("value")),
        lambda record: transform(
            csv_text.fields(record),
            lambda field: coalesce(csv_text.value(field), lit("")),
        ),
    )
    results = (
        create_key_value_df(spark, *enumerate(texts))
        .select("value", records_col)
        .collect()
    )
    assert [
        text for text, parsed in results if parsed != parse_csv_reference(text)
    ] == []


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_downloads_round_trips_csv_writer_output(spark, quoting):
    texts = [*made_up.EDGE_CASE_TEXTS, '"x", ' * 200_000]
    rows = [make_incident(id, description=text) for id, text in enumerate(texts)]
    body = made_up.to_csv_text(
        rows, ["extra", *reversed(schemas.RAW.names)], quoting=quoting
    )
    valid_df = downloads.get_valid_records(
        parse(spark, make_download(9, "\ufeff" + body))
    ).drop("file_id")
    assert [row.asDict() for row in valid_df.orderBy("id").collect()] == rows


def test_invalid_records_are_retained_with_reason(spark):
    reasons = {
        VALID_CSV_LINE + ",": "field_count",
        VALID_CSV_LINE.replace("1,", '"",', 1): "id_missing",
        VALID_CSV_LINE.replace(",11,", ",2147483648,"): "beat_unreadable",
        VALID_CSV_LINE.replace(",2024,", ", 2024,"): "year_unreadable",
        VALID_CSV_LINE.replace("10.5", "9" * 400): "latitude_unreadable",
        VALID_CSV_LINE.replace("BICYCLE", 'BI"CYCLE'): "broken_quoting",
        f'2,"never closed\n{VALID_CSV_LINE}': "broken_quoting",
    }
    lines = [HEADER, VALID_CSV_LINE.replace("10.5", "NaN"), *reasons]
    parsed_df = parse(spark, make_download(1, "\n".join(lines)))
    invalid_df = (
        downloads.bad_records(parsed_df)
        .orderBy("record_number")
        .select("record", "reason")
    )
    assert list(map(tuple, invalid_df.collect())) == list(reasons.items())
    valid_rows = downloads.get_valid_records(parsed_df).collect()
    assert [(row.id, row.latitude) for row in valid_rows] == [(1, None)]


def test_rejected_files_are_retained_with_reason(spark):
    parsed_df = parse(
        spark,
        make_download(1, HEADER, http_status=None),
        make_download(2, "\ufeff\r\n"),
        make_download(3, HEADER.replace("ward", "Ward").replace("beat,", "")),
        make_download(4, HEADER + ",id"),
        make_download(5, HEADER),
    )
    rejected_files = downloads.refused_files(parsed_df).drop("file_name").collect()
    assert_same_rows(
        rejected_files,
        [
            (1, "http_error", None),
            (2, "empty", None),
            (3, "bad_header", "beat,ward"),
            (4, "bad_header", ""),
        ],
    )


@pytest.mark.parametrize("table_format", tables.TABLE_FORMATS)
def test_stage_table_round_trip(spark, tmp_path, table_format):
    texts = [None, "", *made_up.EDGE_CASE_TEXTS]
    rows = [
        make_incident(id, description=text, latitude=0.1 + id / 3e9)
        for id, text in enumerate(texts)
    ]
    cleaned_df = made_up.create_flagged_df(spark, rows).select(*schemas.CLEANED.names)
    assert tables.write_table(cleaned_df, str(tmp_path), table_format) == (
        len(rows),
        24,
    )
    assert_same_rows(
        tables.read_stage(spark, str(tmp_path), schemas.CLEANED).collect(),
        cleaned_df.collect(),
    )


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    rows = [
        make_incident(1, district="007", description=""),
        make_incident(2, ward="junk"),
    ]
    text = made_up.to_csv_text(rows, sorted(schemas.RAW.names), quoting=csv.QUOTE_ALL)
    (tmp_path / "pull.csv.gz").write_bytes(gzip.compress(text.encode()))
    actual = tables.read_raw(spark, str(tmp_path / "pull.csv.gz")).collect()
    assert [row.asDict() for row in actual] == [
        make_incident(1, district=7, description=None),
        make_incident(2, ward=None),
    ]


def test_read_raw_uses_per_file_headers_but_read_stage_requires_matching_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        made_up.to_csv_text([make_incident()], schemas.RAW.names[2:])
    )
    with pytest.raises(schemas.SchemaError, match="lacks required columns: date,id"):
        tables.read_raw(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(made_up.to_csv_text([make_incident()]))
    (tmp_path / "b c.csv").write_text(
        made_up.to_csv_text([make_incident()], sorted(schemas.RAW.names))
    )
    actual = tables.read_raw(spark, str(tmp_path)).collect()
    assert [row.asDict() for row in actual] == [make_incident()] * 2
    with pytest.raises(Exception, match="header does not conform"):
        tables.read_stage(spark, str(tmp_path), schemas.RAW).collect()


@pytest.mark.parametrize(
    "line, complaint", [("7.5,a", "key: 7.5"), ("7,a,b", "MALFORMED")]
)
def test_read_stage_accepts_integral_floats_and_rejects_bad_rows(
    spark, tmp_path, line, complaint
):
    (tmp_path / "a.csv").write_text('key,value\n7.0,a\n"",b\n')
    actual = tables.read_stage(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()
    assert_same_rows(actual, [(7, "a"), (None, "b")])
    (tmp_path / "b.csv").write_text(f"key,value\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        tables.read_stage(spark, str(tmp_path), KEY_VALUE_SCHEMA).select(
            "key"
        ).collect()


def test_chunked_dump_parsing_matches_whole_file_parsing(spark, tmp_path):
    texts = sorted(made_up.EDGE_CASE_TEXTS * 3, key=len)
    rows = [make_incident(id, description=text) for id, text in enumerate(texts)]
    malformed_line = VALID_CSV_LINE.replace("BICYCLE", 'BI"CYCLE')
    body = f'\ufeff\n{made_up.to_csv_text(rows)}\r\n{malformed_line}\n\n{VALID_CSV_LINE}\n2,"open\n{VALID_CSV_LINE}'
    (tmp_path / "dump.csv").write_bytes(body.encode())
    whole_df = dumps.from_table(
        frame(spark, [{"file_id": 1, "body": body}], schemas.DUMPS)
    )
    chunked_df = dumps.from_files(spark, str(tmp_path), piece_chars=50)
    assert chunked_df.count() > 10
    assert_same_rows(
        *(
            dumps.parse_dumps(df).drop("file_id", "file_name").collect()
            for df in (chunked_df, whole_df)
        )
    )


def test_conform_widens_numeric_types_and_rejects_incompatible_types(spark):
    narrow_df = spark.range(1).selectExpr(
        "'a' AS value", "int(id) AS key", "0 AS extra"
    )
    widened_df = schemas.conform(narrow_df, KEY_VALUE_SCHEMA, "pairs")
    assert widened_df.dtypes == [("key", "bigint"), ("value", "string")]
    with pytest.raises(
        schemas.SchemaError, match="pairs holds key as string, expected bigint"
    ):
        schemas.conform(
            narrow_df.withColumn("key", lit("0")), KEY_VALUE_SCHEMA, "pairs"
        )


def test_batch_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    table.append(0, create_key_value_df(spark, (1, "a")))
    table.append(0, create_key_value_df(spark, (1, "delivered again")))
    create_key_value_df(spark, (2, "never confirmed")).write.parquet(
        str(tmp_path / "batch-00000001")
    )
    assert_same_rows(table.read().collect(), [(1, "a")])

    table.append(1, create_key_value_df(spark, (2, "b")))
    table.replace(2, create_key_value_df(spark, (3, "c")))
    assert_same_rows(table.read().collect(), [(3, "c")])
    assert_same_rows(table.read(before=2).collect(), [(1, "a"), (2, "b")])


def test_keyed_table_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(2)
    table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_after=2),
        {},
    )
    for batch_id in range(6):
        keys = rng.sample([None, *range(6)], 3)
        changes = {key: rng.choice([None, f"batch {batch_id}"]) for key in keys}
        changes_df = create_key_value_df(spark, *changes.items()).withColumn(
            "removed", isnull("value")
        )
        table.upsert(batch_id, changes_df)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read().collect(), expected.items())


def test_large_file_is_parsed_across_multiple_partitions(spark):
    parsed_df = parse(
        spark, make_download(1, "\n".join([HEADER, *[VALID_CSV_LINE] * 30_000]))
    )
    partition_sizes = [
        row["count"]
        for row in parsed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)
