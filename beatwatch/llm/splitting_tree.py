"""Split exact quotas across shards as a random permutation would, using only SQL expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from beatwatch.llm.frames import get_shuffle_partitions, deterministic_uniform
from beatwatch.operators.materialize import checkpoint_with_stats

# Number of tree levels to expand before checkpointing and repartitioning.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute the ``quota`` items of each ``kind``, numbered from 0, across equal-sized shards.

    Each output row allocates ``share`` items of a kind to a ``shard``, starting at rank ``first``.
    The ranges for a kind cover its quota exactly, and shard totals differ by at most one.

    Each tree node covers the shards in ``[low, high)``. It stores prefix sums over the kinds, both
    for its own items and for the items in all preceding shards.
    """
    n_kinds, total = quotas.agg(F.count("*"), coalesce(F.sum("quota"), lit(0))).first()
    depth = max(1, (n_kinds - 1).bit_length())
    prefix_sums = quotas.select(
        F.sum("quota").over(Window.orderBy("kind")).alias("so_far")
    )
    padding = f"array_repeat({total}L, {2**depth - n_kinds})"
    nodes = prefix_sums.selectExpr(
        "0 AS low",
        f"{n_shards} AS high",
        f"concat(array(0L), sort_array(collect_list(so_far)), {padding}) AS held",
        f"array_repeat(0L, {2**depth + 1}) AS earlier",
    )

    def count_items_before(shard: Column) -> Column:
        return shard.cast("long") * (total // n_shards) + least(
            shard, lit(total % n_shards)
        )

    middle = expr("int((low + high) div 2)")
    left_size = count_items_before(middle) - count_items_before(col("low"))
    left_sample = _draw_multivariate_hypergeometric(
        left_size, depth, xxhash64(lit(seed), "low", "high")
    )
    children = expr(
        """inline(array(
            struct(low, middle AS high, drawn AS held, earlier),
            struct(middle AS low, high,
                   zip_with(held, drawn, (all, gone) -> all - gone) AS held,
                   zip_with(earlier, drawn, (before, gone) -> before + gone) AS earlier)))"""
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = checkpoint_with_stats(nodes).frame.repartition(
                get_shuffle_partitions(quotas.sparkSession), "low"
            )
        parents = nodes.withColumns({"middle": middle, "drawn": left_sample})
        nodes = parents.select(children).filter("low < high")

    shares = nodes.withColumn(
        "kind", expr(f"explode(sequence(0, {2**depth - 1}))")
    ).selectExpr(
        "low AS shard",
        "kind",
        "earlier[kind + 1] - earlier[kind] AS first",
        "held[kind + 1] - held[kind] AS share",
    )
    allocations = shares.filter("share > 0").join(
        quotas.select("kind", "quota"), "kind"
    )
    return allocations.repartition(
        get_shuffle_partitions(quotas.sparkSession), "shard", "kind"
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``draws`` draws from ``population`` without replacement.

    Uses the Gumbel-max trick, with log probabilities computed from the ratio between consecutive
    outcomes. Outcomes more than ten standard deviations from the mean are skipped, as their
    probability is negligible at double precision.
    """
    rate = successes / population
    mean = draws * rate
    radius = 10 * sqrt(mean * (1 - rate) * (1 - draws / population)) + 12
    lower = greatest(lit(0), draws + successes - population)
    upper = least(draws, successes)
    outcomes = sequence(
        greatest(lower, floor(mean - radius)), least(upper, ceil(mean + radius))
    )

    def make_state(log_weight: Column, max_score: Column, argmax: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            max_score.alias("best"),
            argmax.alias("winner"),
        )

    def update(acc: Column, count: Column) -> Column:
        score = acc["log_weight"] - log(-log(deterministic_uniform(seed, count)))
        ratio = (successes - count) / (count + 1) * (draws - count)
        return make_state(
            acc["log_weight"]
            + log(ratio / (population - successes - draws + count + 1)),
            greatest(score, acc["best"]),
            when(score > acc["best"], count).otherwise(acc["winner"]),
        )

    initial = make_state(lit(0.0), lit(float("-inf")), lit(0).cast("long"))
    return when(lower == upper, upper).otherwise(
        aggregate(outcomes, initial, update)["winner"]
    )


def _draw_multivariate_hypergeometric(
    sample_size: Column, depth: int, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample from a node, as prefix sums over the kinds.

    The sample is split between the two halves of the kinds, then recursively within each half.
    """

    def split_intervals(totals: Column, stride: Column) -> Column:
        def prefix_sum_at(index: Column) -> Column:
            before, after = (
                get(totals, shiftright(index, 1) + step) for step in (0, 1)
            )
            left, centre, right = (
                get("held", (index + step) * stride) for step in (-1, 0, 1)
            )
            split_seed = xxhash64(seed, index * stride)
            left_count = hypergeometric(
                right - left, centre - left, after - before, split_seed
            )
            return when(index % 2 == 0, before).otherwise(before + left_count)

        return transform(sequence(lit(0), 2 * size(totals) - 2), prefix_sum_at)

    strides = lit([2**power for power in reversed(range(depth))])
    return aggregate(strides, array(lit(0).cast("long"), sample_size), split_intervals)
