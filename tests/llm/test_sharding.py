"""Test shard boundaries against the optimal contiguous partitioning."""

import functools
import hashlib
import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from beatwatch.llm import queries, sharding
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    check_and_extract_documents,
    create_df,
)


def compute_optimal_capacity(sizes, num_shards):
    prefix_sums = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(num_groups, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[num_groups]
        return min(
            max(
                min_capacity(split, remaining_shards - 1),
                prefix_sums[num_groups] - prefix_sums[split],
            )
            for split in range(num_groups + 1)
        )

    return min_capacity(len(sizes), num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "groups, shards, largest", [(150, 7, 30), (150, 12, 10**12), (3, 5, 9), (40, 1, 9)]
)
def test_minimizes_largest_shard_size(spark, groups, shards, largest):
    rng = random.Random(shards)
    rows = [(rng.randrange(groups), rng.randint(1, largest)) for _ in range(300)]
    input_df = create_df(spark, rows, "group long, size long")
    sharded = sharding.assign_shards(
        input_df, shards, col("size"), col("group"), col("size")
    )

    actual = sharded.rows.orderBy("shard", "slot").collect()
    assert [(row.group, row.size) for row in actual] == sorted(rows)
    assert len({(row.group, row.shard) for row in actual}) == len(
        {row.group for row in actual}
    )
    assert_contiguous_slots(actual)
    group_sizes, shard_sizes = Counter(), Counter()
    for row in actual:
        group_sizes[row.group] += row.size
        shard_sizes[row.shard] += row.size
    assert sharded.sizes == [shard_sizes[shard] for shard in range(shards)]
    assert max(sharded.sizes) == compute_optimal_capacity(
        list(group_sizes.values()), shards
    )
    assert len(shard_sizes) == min(groups, shards)


def test_isolates_skewed_key_and_balances_remaining_shards(spark, as_if_huge):
    skewed_df = spark.range(3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 1500, id) AS key"
    )
    sharded = sharding.assign_shards(skewed_df, 11, lit(5000), col("key"), lit(0))
    assert sharded.sizes == [1_000_000] * 5 + [5_000_000] + [1_000_000] * 5
    assert_contiguous_slots(sharded.rows.collect())


def test_splits_sample_into_forty_balanced_shards(spark, small_data, sample):
    texts = {row.doc_id: row.text.encode() for row in sample("documents").collect()}
    rows = queries.document_shards(spark, small_data).collect()
    assert_same_rows(
        ((*row[:4], row.grown_shard) for row in rows),
        (
            (id, len(text) + 16, zlib.crc32(text), "bytes", None)
            for id, text in texts.items()
        ),
    )
    assert_contiguous_slots(rows)
    sorted_by_hash = sorted(
        rows, key=lambda row: (hashlib.sha256(texts[row[0]]).digest(), row[0])
    )
    assert sorted_by_hash == sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert 0.6 < min(sizes) * 40 / sum(sizes) and max(sizes) * 40 / sum(sizes) < 1.15


def test_write_preserves_edge_case_rows_and_colocates_identical_texts(
    spark, odd_docs, tmp_path
):
    stale_slot_df = odd_docs.withColumn("slot", lit("stale"))
    sharding.shard_documents(stale_slot_df, 4).write(str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(check_and_extract_documents(written_df), make_edge_case_rows())
    rows = written_df.collect()
    assert_contiguous_slots(rows)
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {r.text or "" for r in rows}
    )


def test_empty_input_returns_empty_shards(no_docs):
    sharded = sharding.shard_documents(no_docs, 3)
    assert (sharded.rows.collect(), sharded.sizes) == ([], [0, 0, 0])
