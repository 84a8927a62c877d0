"""Build incident version history, distinguishing real changes from no-op deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, concat_ws, expr, lit, struct, when

from beatwatch import schemas
from beatwatch.functions.columns import to_indicator, null_as_false
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.ordering import with_running_totals
from beatwatch.session import skew_threshold

DELIVERY_SCHEMA = schemas.struct(
    schemas.RAW,
    delivery_id=schemas.LONG,
    updated_on=schemas.TIME,
    withdrawn=schemas.BOOLEAN,
)
VERSIONED_SCHEMA = schemas.struct(
    DELIVERY_SCHEMA,
    version=schemas.INT,
    valid_to=schemas.TIME,
    is_current=schemas.BOOLEAN,
    changed_columns=schemas.TEXT,
)

_TRACKED_COLUMNS = sorted({*schemas.RAW.names, "withdrawn"} - {"id"})


def assign_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and assign each an SCD Type 2 ``version``, or null if unchanged.

    Deliveries for an id are ordered by ``updated_on`` (nulls first), then ``delivery_id``.
    Consecutive rows are compared with a self-join on sequence number instead of a window, so a
    single id can have any number of deliveries.
    """
    column_exprs = {
        name: expr(f"nanvl({name}, NULL)") for name in ("latitude", "longitude")
    }
    column_exprs |= {"withdrawn": null_as_false(col("withdrawn")), "place": lit(1)}
    deduplicated = (
        deliveries.select(*DELIVERY_SCHEMA.names).withColumns(column_exprs).distinct()
    )
    ranked = with_running_totals(
        deduplicated, ["id"], [asc("updated_on"), asc("delivery_id")], ["place"]
    )
    sequenced = checkpoint_with_stats(
        ranked.selectExpr(*DELIVERY_SCHEMA.names, "place_before AS place")
    ).frame

    previous = sequenced.select(
        "id", expr("place + 1 place"), struct(*_TRACKED_COLUMNS).alias("before")
    )
    diff_exprs = (
        expr(f"if({name} <=> before.{name}, NULL, '{name}')")
        for name in _TRACKED_COLUMNS
    )
    compared = (
        sequenced.join(previous, ["id", "place"], "left")
        .withColumn(
            "changed_columns", when(col("place") > 0, concat_ws(",", *diff_exprs))
        )
        .withColumn("opens", to_indicator(~col("changed_columns").eqNullSafe("")))
        .drop("before")
    )
    slice_by = expr(f"place div {skew_threshold(deliveries.sparkSession)}")
    versioned = with_running_totals(
        compared, ["id"], [asc("place")], ["opens"], slice_by
    ).selectExpr("*", "if(opens = 1, int(opens_before) + 1, NULL) AS version")
    end_times = versioned.selectExpr(
        "id", "version - 1 AS version", "updated_on AS valid_to"
    )
    return (
        versioned.filter("version IS NOT NULL")
        .join(end_times, ["id", "version"], "left")
        .unionByName(versioned.filter("version IS NULL"), allowMissingColumns=True)
        .withColumn("is_current", expr("version <=> opens_total"))
        .select(*VERSIONED_SCHEMA.names)
    )
