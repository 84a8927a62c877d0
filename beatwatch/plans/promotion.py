"""Retraining job: promote a candidate model only if it beats the incumbent on the latest data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from beatwatch import schemas
from beatwatch.model import evaluation
from beatwatch.model.evaluation import PROBABILITY_COL
from beatwatch.model.forest import (
    SeverityModel,
    unpivot_class_counts,
    prepare_scoring_patterns,
    training_set,
)
from beatwatch.model.inputs import DEFAULT_SETTINGS, ModelSettings, model_input
from beatwatch.operators.cleaning import clean
from beatwatch.operators.features import with_flags
from beatwatch.operators.joins import estimate_key_counts, join_lookup
from beatwatch.operators.materialize import run_concurrently, checkpoint_with_stats
from beatwatch.operators.revisions import apply_revisions
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.batch_tables import BatchTable
from beatwatch.sources.tables import read_parquet, create_small_frame

COMPARISON_SCHEMA = schemas.struct(
    model=schemas.TEXT,
    **dict.fromkeys(("train_rows", "test_rows", "positives"), schemas.LONG),
    **dict.fromkeys(("recall", "roc_auc", "baseline_auc"), schemas.DOUBLE),
    is_serving=schemas.BOOLEAN,
)

# Estimated size of a row that contains only an id.
_ID_BYTES = 16


class ModelRegistry:
    """Stores model versions and their promotion decisions.

    The latest committed decision identifies the serving version. It is written after its models,
    which later runs never modify, so a failure at any point leaves a complete version serving.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = OutputLayout(output).models
        decision_schema = schemas.struct(COMPARISON_SCHEMA, version=schemas.TEXT)
        self._decisions = BatchTable(
            spark, f"{self._folder}/decisions", decision_schema
        )

    def record(
        self, models: dict[str, SeverityModel], comparison_df: DataFrame
    ) -> None:
        batch_id = (self._decisions.last_batch() or 0) + 1
        for name, model in models.items():
            model.save(self._spark, f"{self._folder}/{batch_id}-{name}")
        self._decisions.replace(
            batch_id, comparison_df.selectExpr("*", f"'{batch_id}-' || model version")
        )

    def decision(self) -> DataFrame:
        return self._decisions.read()

    def load(self, version: str) -> SeverityModel:
        return SeverityModel.load(self._spark, f"{self._folder}/{version}")

    def serving(self) -> SeverityModel:
        serving_row = self.decision().filter("is_serving").first()
        if serving_row is None:
            raise FileNotFoundError(f"No model is in service at {self._folder}")
        return self.load(serving_row.version)


def run(
    spark: SparkSession,
    incidents: str,
    feed: str,
    test_from: date,
    output: str,
    rules: RiskRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> Report:
    """Write the incumbent, the candidate and the promotion decision to ``models``.

    The incumbent trains on the stored incidents and the candidate on those incidents with the feed
    applied. Neither trains on an incident dated on or after ``test_from`` in any version. The
    candidate is promoted only if its test AUC is strictly higher. If either training set is empty,
    the registry is left unchanged.
    """
    stored_df = read_parquet(spark, incidents, schemas.RAW)
    updated_df = apply_revisions(stored_df, read_parquet(spark, feed, schemas.FEED))
    raw_dfs = {"incumbent": stored_df, "candidate": updated_df}
    feature_dfs = {
        name: with_flags(clean(raw_df, rules), rules)
        for name, raw_df in raw_dfs.items()
    }
    in_test_period = col("date_ts") >= lit(test_from).cast("timestamp_ntz")
    test_set = checkpoint_with_stats(
        model_input(
            feature_dfs["candidate"].filter(in_test_period), settings, carry=["id"]
        )
    )

    # The feed adds at most one row per id, so the stored ids are enough to detect skewed keys.
    join_options = {
        "size_bytes": test_set.rows * _ID_BYTES,
        "key_counts": estimate_key_counts(stored_df, ["id"]),
    }

    def train(name: str) -> tuple[SeverityModel, int]:
        pre_cutoff_df = feature_dfs[name].filter(~in_test_period)
        test_ids_df = test_set.frame.select("id")
        train_df = join_lookup(
            pre_cutoff_df, test_ids_df, ["id"], "anti", **join_options
        )
        with training_set(train_df, settings) as train_set:
            return train_set.fit(settings), sum(train_set.class_sizes.values())

    training_results = run_concurrently(
        spark, {name: lambda name=name: train(name) for name in feature_dfs}
    )
    if not all(train_rows for _, train_rows in training_results.values()):
        return Report(details={"serving": None})

    models = {name: model for name, (model, _) in training_results.items()}
    metrics = _evaluate_models(models, test_set.frame, settings)
    aucs = {
        name: model_metrics.get("roc_auc") for name, model_metrics in metrics.items()
    }
    serving_name = max(models, key=lambda name: aucs[name] or 0.0)
    comparison_rows = [
        (
            *(name, train_rows, test_set.rows),
            *(metrics[name].get("positives", 0), metrics[name].get("recall", 0.0)),
            *(aucs[name], aucs["baseline"], name == serving_name),
        )
        for name, (_, train_rows) in training_results.items()
    ]
    ModelRegistry(spark, output).record(
        models, create_small_frame(spark, comparison_rows, COMPARISON_SCHEMA)
    )
    return Report(details={"serving": serving_name, "roc_auc": aucs})


def _evaluate_models(
    models: dict[str, SeverityModel], test_df: DataFrame, settings: ModelSettings
) -> dict[str, dict]:
    """Return metrics for each model and an alert-at-night ``baseline`` (empty if no test rows)."""
    patterns_df = prepare_scoring_patterns(test_df, settings)
    baseline_df = unpivot_class_counts(
        patterns_df.withColumn(PROBABILITY_COL, expr("double(high_risk_time)"))
    )
    scores_df = baseline_df.withColumn("model", lit("baseline"))
    for name, model in models.items():
        scores_df = scores_df.unionByName(
            model.score_counted(patterns_df).withColumn("model", lit(name))
        )
    scores_df = checkpoint_with_stats(scores_df).frame
    confusion_df = evaluation.confusion(
        scores_df, ["model"], settings.threshold, count="incidents"
    )
    recall_df = confusion_df.select("model", evaluation.headline("recall", digits=None))
    ranking_df = evaluation.ranking_quality(scores_df, ["model"], count="incidents")
    metric_rows = ranking_df.join(recall_df, "model").collect()
    return {name: {} for name in ("baseline", *models)} | {
        row.model: row.asDict() for row in metric_rows
    }
