"""Data quality checks for the delivery feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from beatwatch.functions.ratios import ratio
from beatwatch.functions.risk import severity_tier
from beatwatch.operators.deliveries import not_withdrawn
from beatwatch.rules import DEFAULT_RULES, RiskRules


def severity_revisions(
    feed_df: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Count incidents by the severity class of their earliest and latest delivered versions.

    Alerts are evaluated on initial reports, but the publisher may reclassify or withdraw them.
    ``share`` is the fraction of each initial class that transitions to each current class, which
    indicates how reliable initial reports are.
    """
    offence = col("primary_type")
    label = (
        when(~not_withdrawn(), "withdrawn")
        .when(offence.isNull(), "unknown")
        .when(severity_tier(offence, rules) >= rules.high_severity_from, "severe")
        .otherwise("mild")
    )
    version = struct("updated_on", "delivery_id", label.alias("label"))
    transitions_df = (
        feed_df.groupBy("id")
        .agg(
            F.min(version).label.alias("first_class"),
            F.max(version).label.alias("current_class"),
        )
        .groupBy("first_class", "current_class")
        .agg(count("*").alias("incident_count"))
    )
    first_class_total = F.sum("incident_count").over(Window.partitionBy("first_class"))
    return transitions_df.withColumn(
        "share", ratio("incident_count", first_class_total)
    )
