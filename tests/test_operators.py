"""Tests for the generic operators against brute-force references, using skewed keys."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, floor, length, spark_partition_id

from beatwatch import schemas, session
from beatwatch.operators.batches import iter_chunks
from beatwatch.operators.components import connected_components
from beatwatch.operators.dealing import stratified_split
from beatwatch.operators.extracts import take_earliest
from beatwatch.operators.history import with_prior_counts
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import collect_bounded, checkpoint_with_stats
from beatwatch.operators.ordering import with_running_totals, top_n_per_group
from beatwatch.operators.revisions import RevisionLog
from beatwatch.sources.tables import create_small_frame
from tests import made_up
from tests.compare import assert_same_rows


def create_numeric_df(spark, rows, *columns):
    return create_small_frame(
        spark, rows, schemas.struct(**dict.fromkeys(columns, schemas.LONG))
    )


def generate_skewed_pairs(count):
    """Return (key, value) pairs where about a third of the keys are 0 and a sixth are null."""
    rng = random.Random(count)
    keys = [0, 0, None, *[...] * 3]
    sampled_keys = (rng.choice(keys) for _ in range(count))
    return [
        (rng.randrange(1, 60) if key is ... else key, i)
        for i, key in enumerate(sampled_keys)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("fits", ["all", "crowded entries", "nothing"])
def test_join_lookup_matches_standard_join(spark, configured, as_if_huge, fits, how):
    df = create_numeric_df(spark, generate_skewed_pairs(900), "key", "value")
    entries = [(key, -key) for key in range(0, 90, 2)] + [(0, 5), (None, 1)]
    lookup_df = create_numeric_df(spark, entries, "key", "found").withColumn(
        "key", col("key").cast("int")
    )
    limit = {"all": "9999", "crowded entries": "400", "nothing": "-1"}[fits]
    with configured(
        {session.MAX_BROADCAST_BYTES: limit, session.ROWS_PER_TASK: "1000"}
    ):
        actual = join_lookup(df, lookup_df, ["key"], how).collect()
    assert_same_rows(actual, df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot", ["0L", "NULL"])
@pytest.mark.parametrize("limit", ["400", "-1"])
def test_large_lookup_join_avoids_partition_skew(
    spark, configured, as_if_huge, hot, limit
):
    df = spark.range(6000, numPartitions=30).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key"
    )
    with configured(
        {"spark.sql.shuffle.partitions": "30", session.MAX_BROADCAST_BYTES: limit}
    ):
        joined_df = join_lookup(df, spark.range(6000).toDF("key"), ["key"])
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize("sliced_by_hundreds", [False, True])
def test_running_totals(spark, either_scale, sliced_by_hundreds):
    rows = [
        (key or 0, position, position % 7)
        for key, position in generate_skewed_pairs(700)
    ]
    bucket_expr = floor(col("at") / 100) if sliced_by_hundreds else None
    totals_df = with_running_totals(
        create_numeric_df(spark, rows, "key", "at", "size"),
        ["key"],
        [asc("at")],
        ["size"],
        bucket_expr,
    )
    assert_same_rows(
        totals_df.select("key", "at", "size_before", "size_total").collect(),
        [
            (
                key,
                position,
                sum(
                    size
                    for other_key, other_position, size in rows
                    if other_key == key and other_position < position
                ),
                sum(size for other_key, _, size in rows if other_key == key),
            )
            for key, position, _ in rows
        ],
    )


@pytest.mark.parametrize("rows_per_task", ["10", "1000", "9000"])
def test_prior_counts_across_skew_thresholds(spark, configured, rows_per_task):
    rng = random.Random(3)
    start = datetime(1969, 12, 25)
    rows = [
        (key, i % 3, start + timedelta(minutes=20 * rng.randrange(1000)))
        for key, i in generate_skewed_pairs(400)
    ]
    rows += [(0, None, start + timedelta(days=7, hours=5))] * 200
    schema = schemas.struct(first=schemas.LONG, second=schemas.LONG, time=schemas.TIME)

    def count_prior(row, column_index):
        same_key_rows = (
            other for other in rows if other[column_index] == row[column_index]
        )
        return (
            0
            if row[column_index] is None
            else sum(other[2] < row[2] for other in same_key_rows)
        )

    with configured({session.ROWS_PER_TASK: rows_per_task}):
        output_cols = {"first": "before_first", "second": "before_second"}
        actual = with_prior_counts(
            create_small_frame(spark, rows, schema), "time", output_cols
        ).collect()
    assert_same_rows(
        actual, [(*row, count_prior(row, 0), count_prior(row, 1)) for row in rows]
    )


def test_iter_chunks_preserves_rows_and_keeps_equal_keys_together():
    batch_keys = [[1, 1], [], [1, 1], [1, 2], [2, 3, 3], [4]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int8())}) for keys in batch_keys
    )
    chunks = [
        chunk["key"].to_pylist() for chunk in iter_chunks(batches, 2, sorted_by="key")
    ]
    assert chunks == [[1, 1, 1, 1, 1], [2, 2, 3, 3], [4]]


def test_top_n_per_group_assigns_distinct_ranks_to_duplicates(spark, either_scale):
    rows = [(key, i // 20) for key, i in generate_skewed_pairs(800)]
    expected = []
    for key in {key for key, _ in rows}:
        top_values = sorted(
            (value for other_key, value in rows if other_key == key), reverse=True
        )[:4]
        expected += [
            (key, value, rank) for rank, value in enumerate(top_values, start=1)
        ]
    top_df = top_n_per_group(
        create_numeric_df(spark, rows, "key", "value"), ["key"], [desc("value")], 4
    )
    assert_same_rows(top_df.collect(), expected)


def make_graph_cases():
    rng = random.Random(11)
    nodes = rng.sample(range(-(2**40), 2**40), 3000)
    star_edges = [(nodes[0], node) for node in nodes[:900]]
    return {
        "none": [],
        "long chain": list(itertools.pairwise(nodes)),
        "hub and loops": [*star_edges, (1, 1), (2, 3), (3, 2)],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(1600)],
    }


@pytest.mark.parametrize("shape", make_graph_cases())
@pytest.mark.parametrize("tasks_needed", [1, 8])
def test_connected_components(spark, configured, shape, tasks_needed):
    edges = make_graph_cases()[shape]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((expected[a], expected[b]), key=len)
        larger |= smaller
        expected.update(dict.fromkeys(smaller, larger))

    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        session.ROWS_PER_TASK: str(max(2, len(edges) // tasks_needed)),
    }
    with configured(settings):
        assignments = connected_components(
            create_numeric_df(spark, edges, "a", "b")
        ).collect()
    actual = {}
    for node, component in assignments:
        actual.setdefault(component, set()).add(node)
    assert len(assignments) == len(expected)
    assert actual == {component: expected[component] for component in actual}


def test_stratified_split_is_exact_and_independent_of_row_order(spark, either_scale):
    rows = [(i % 2, i) for i in range(1000)] + [(1, None)] * 500 + [(None, 1), (7, 2)]

    def compute_split_sizes(class_sizes):
        return {
            label: [size // 5, 0, size - size // 5]
            for label, size in class_sizes.items()
        }

    def run_split(input_rows, seed):
        result = stratified_split(
            create_numeric_df(spark, input_rows, "label", "value"),
            "label",
            [0, 1],
            compute_split_sizes,
            seed,
        )
        return Counter(map(tuple, result.rows.collect()))

    baseline = run_split(rows, seed=1)
    split_sizes = Counter((label, part) for label, _, part in baseline.elements())
    assert split_sizes == {(0, 0): 100, (0, 2): 400, (1, 0): 200, (1, 2): 800}
    assert 70 < baseline[1, None, 0] < 130
    assert run_split(rows[::-1], seed=1) == baseline
    assert run_split(rows, seed=2) != baseline


@pytest.mark.parametrize("cap", [7, 150, 290, 1000])
def test_take_earliest_is_exact_with_skewed_timestamps(spark, either_scale, cap):
    start = datetime(2024, 3, 9)
    times = [start + timedelta(hours=id * 37 % 101) for id in range(180)]
    times += [start + timedelta(hours=26)] * 100 + [None] * 20
    rows = [{"id": id * 7 % 300, "date": time} for id, time in enumerate(times)]
    df = made_up.frame(spark, rows, schemas.struct(id=schemas.LONG, date=schemas.TIME))
    sorted_rows = sorted(rows, key=lambda row: (row["date"] or datetime.max, row["id"]))
    assert_same_rows(
        take_earliest(df, cap).collect(), (row.values() for row in sorted_rows[:cap])
    )


def test_revision_log_is_independent_of_order_batching_and_duplicates(spark, tmp_path):
    rng = random.Random(4)
    feed = [
        made_up.make_delivery(
            delivery_id, rng.randrange(25), rng.choice([None, 1, 2, 3])
        )
        for delivery_id in range(120)
    ]
    sorted_feed = sorted(
        feed, key=lambda row: (row["updated_on"] or datetime.min, row["delivery_id"])
    )
    latest_by_id = {row["id"]: row["delivery_id"] for row in sorted_feed}

    shuffled_feed = rng.sample(feed * 2, 240)
    log = RevisionLog(spark, str(tmp_path), fold_after=3)
    net_counts = Counter()
    for batch_id in range(5):
        log.merge(
            batch_id, made_up.frame(spark, shuffled_feed[batch_id::5], schemas.FEED)
        )
        for change in log.changes(batch_id).collect():
            net_counts[change.id, change.delivery_id] += change.sign

    assert dict(log.winners().select("id", "delivery_id").collect()) == latest_by_id
    nonzero_counts = {key: count for key, count in net_counts.items() if count}
    assert nonzero_counts == dict.fromkeys(latest_by_id.items(), 1)


def test_checkpoint_size_includes_strings_and_nested_values(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array(repeat('y', 500)) AS list"
    )
    checkpoint = checkpoint_with_stats(wide_df, longest=F.max(length("text")))
    assert (checkpoint.rows, checkpoint.stats) == (10, {"longest": 1000})
    assert 15_000 <= checkpoint.size_bytes <= 16_000


def test_small_checkpoint_is_coalesced_to_at_most_one_partition_per_core(spark):
    checkpoint = checkpoint_with_stats(
        spark.range(0, 1000, numPartitions=5 * session.cores(spark))
    )
    ids, partition_ids = zip(
        *checkpoint.packed.select("id", spark_partition_id()).collect()
    )
    assert sorted(ids) == list(range(1000)) and len(
        set(partition_ids)
    ) <= session.cores(spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="More than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def make_stub_cluster_session(settings):
    """Return a minimal mock of a YARN SparkSession for testing directory resolution."""
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=settings)


def test_scratch_dir_is_under_configured_checkpoint_dir():
    spark = make_stub_cluster_session({session.CHECKPOINT_DIR: "hdfs:///shared/"})
    first, second = (session.new_scratch_dir(spark, "trial") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/trial-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_checkpoint_dir(make_stub_cluster_session({}))
