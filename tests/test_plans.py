"""Tests for physical plan properties that affect scalability, and for fault tolerance."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from beatwatch import catalog, datasets, schemas
from beatwatch.model import sampling
from beatwatch.operators import extracts
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.plans.upsert import IncidentStore
from beatwatch.sources import downloads, tables
from beatwatch.sources.ranged_tables import RangePartitionedTable
from tests import made_up
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys, configured):
    def capture_plan(df, mode="simple"):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "9999",
        }
        with configured(settings):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    return [re.findall(r"(\w+):", schema) for schema in read_schemas]


@pytest.mark.parametrize(
    "name, needed",
    [
        ("crime_by_hour", []),
        ("crime_by_district", ["arrest", "district"]),
        ("risk_summary_by_district", ["district", "community_area"]),
        ("dashboard_slicer_totals", ["district", "community_area"]),
    ],
)
def test_summary_uses_single_scan_and_partial_aggregation(
    spark, tiny_data, plan_of, name, needed
):
    plan = plan_of(catalog.QUERIES[name](spark, tiny_data))
    assert get_scanned_columns(plan) == [
        ["date", "primary_type", *needed, "latitude", "longitude"]
    ]
    assert re.search(
        r"PushedFilters: .*IsNotNull\(primary_type\).*LessThanOrEqual\(latitude", plan
    )
    assert "partial_count" in plan.rpartition("Exchange")[2]
    assert plan.count("as timestamp_ntz") == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_ingestion_pushes_down_year_filter(spark, tiny_data, plan_of):
    plan = plan_of(
        extracts.raw_extract(datasets.table(spark, tiny_data, "source_records"))
    )
    assert "GreaterThanOrEqual(year,2023)" in plan and "Exchange" not in plan
    assert len(get_scanned_columns(plan)[0]) == 14


def test_incident_scoring_uses_broadcast_joins_without_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(datasets.features(spark, tiny_data))
    assert (
        plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
    )


def test_hot_key_rows_are_not_shuffled(spark, as_if_huge, plan_of):
    df = spark.range(3000, numPartitions=1).selectExpr("if(id < 1000, 0, id) AS key")
    plan = plan_of(join_lookup(df, spark.range(3000).toDF("key"), ["key"]))
    regular_plan, _, hot_key_plan = plan.partition("\n+- ")
    assert "SortMergeJoin" in regular_plan and "LeftAnti" in regular_plan
    assert (
        "LeftSemi" in hot_key_plan and "Exchange hashpartitioning" not in hot_key_plan
    )


def test_parse_downloads_skips_shuffle_with_many_splits(
    spark, tiny_data, plan_of, configured
):
    with configured({"spark.sql.files.maxPartitionBytes": "16"}):
        parsed_df = downloads.parse_downloads(
            datasets.table(spark, tiny_data, "raw_files")
        )
    assert "Exchange" not in plan_of(parsed_df)


def test_top_n_applies_partial_limit_before_first_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(catalog.QUERIES["riskiest_incidents_per_district"](spark, tiny_data))
    assert "Partial" in plan.rpartition("Exchange hashpartitioning")[2]


def test_codegen_methods_stay_under_jit_size_limit(spark, tiny_data, plan_of):
    parsed_df = downloads.parse_downloads(datasets.table(spark, tiny_data, "raw_files"))
    for df in (
        parsed_df,
        downloads.get_valid_records(parsed_df),
        datasets.features(spark, tiny_data),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("data", ["hostile_data", "small_data"])
def test_point_in_time_risk_avoids_rescans_at_scale(
    spark, request, as_if_huge, plan_of, data
):
    plan = plan_of(
        catalog.QUERIES["point_in_time_risk"](spark, request.getfixturevalue(data))
    )
    assert (
        len(get_scanned_columns(plan)) <= 1
        and plan.count("Exchange hashpartitioning") <= 12
    )


def test_small_merge_prunes_files_and_compacted_store_reads_without_shuffle_or_join(
    spark, as_if_huge, plan_of, tmp_path, monkeypatch
):
    original_segments = RangePartitionedTable.segments
    files_read = []

    def spy_segments(*args):
        files_read.extend(original_segments(*args).inputFiles())
        return original_segments(*args)

    store = IncidentStore(spark, str(tmp_path))
    store.begin_with(
        made_up.frame(spark, [made_up.make_incident(1000 * id) for id in range(800)])
    )
    monkeypatch.setattr(RangePartitionedTable, "segments", spy_segments)
    changes = [
        made_up.make_withdrawal(1, 5000),
        made_up.make_delivery(2, 700_000, ward=9),
    ]
    store.merge(made_up.frame(spark, changes, schemas.FEED))
    assert len(files_read) == 2 and len(store.current().inputFiles()) >= 20

    merged_rows = store.current().collect()
    assert store.fold() == 2 and len(merged_rows) == 799
    assert not re.search("Exchange|Join", plan_of(store.current()))
    assert_same_rows(store.current().collect(), merged_rows)


def fail_first_task_attempts(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_do_not_double_count_rows(spark, tmp_path):
    df = fail_first_task_attempts(spark.range(50_000, numPartitions=3))
    assert checkpoint_with_stats(df, total=F.sum("id")).stats == {
        "total": sum(range(50_000))
    }
    assert tables.write_parquet(df, str(tmp_path)).rows == 50_000
    assert spark.read.parquet(str(tmp_path)).count() == 50_000


def test_train_test_split_is_deterministic_under_task_retries(spark):
    df = made_up.create_flagged_df(spark, made_up.generate_learnable_incidents(500))
    assert_same_rows(
        sampling.assign_train_test_split(fail_first_task_attempts(df)).collect(),
        sampling.assign_train_test_split(df).collect(),
    )


def test_checkpoint_is_independent_of_source_and_cache(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(100).write.parquet(path)
    checkpoint = checkpoint_with_stats(spark.read.parquet(path).repartition(3))
    spark.range(5).write.mode("overwrite").parquet(path)
    spark.catalog.clearCache()
    assert checkpoint.frame.count() == 100 and not checkpoint.frame.is_cached
