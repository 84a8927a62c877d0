"""Deduplication of feed deliveries for batch and streaming queries."""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from beatwatch.functions.columns import null_as_false
from beatwatch.functions.timestamps import month_number, month_start
from beatwatch.operators.batches import Batches
from beatwatch.operators.cleaning import clean
from beatwatch.operators.features import with_flags
from beatwatch.rules import DEFAULT_RULES, RiskRules


def not_withdrawn() -> Column:
    return ~null_as_false(col("withdrawn"))


def get_valid_deliveries(
    feed: DataFrame, columns: Iterable[str], rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return the deduplicated deliveries that pass cleaning and are not withdrawals.

    Only ``delivery_id`` and the requested raw, derived or flag ``columns`` are shuffled.
    """
    valid_df = with_flags(clean(feed.filter(not_withdrawn()), rules), rules)
    return deduplicate_deliveries(
        valid_df.select(*dict.fromkeys(["delivery_id", *columns]))
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop duplicates. Rows with the same ``delivery_id`` are identical, so any one can be kept.

    Streams use no watermark: a duplicate may arrive arbitrarily late, so every ID stays in state.
    """
    if not deliveries.isStreaming:
        return deliveries.distinct()
    locally_deduplicated = deliveries.mapInArrow(
        _deduplicate_within_batches, deliveries.schema
    )
    return locally_deduplicated.dropDuplicates(["delivery_id"])


def monthly_batches(feed: DataFrame, since: date | None = None) -> list[DataFrame]:
    """Split a stored feed by calendar month of arrival, using range filters for data skipping."""

    def received_since(day: Column) -> Column:
        return col("received_at") >= day.cast("timestamp_ntz")

    def received_in(month: Column) -> Column:
        return received_since(month_start(month)) & ~received_since(
            month_start(month + 1)
        )

    filtered_df = feed.filter(received_since(lit(since))) if since else feed
    months = filtered_df.select(month_number("received_at")).distinct().collect()
    return [filtered_df.filter(received_in(lit(month))) for (month,) in sorted(months)]


def _deduplicate_within_batches(batches: Batches) -> Batches:
    """Drop duplicate deliveries within each Arrow batch.

    Unlike a batch query, a stream does no partial aggregation before the shuffle, so a delivery
    stuck in a retry loop would overload one task.
    """
    for batch in batches:
        ids = batch["delivery_id"].to_numpy(zero_copy_only=False)
        _, first_indices = np.unique(ids, return_index=True)
        yield batch if len(first_indices) == len(batch) else batch.take(first_indices)
