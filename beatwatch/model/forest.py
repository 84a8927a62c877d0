"""The severity model: a class-weighted random forest over the encoded features.

It is a probability forest (Malley et al., 2012): each leaf stores the weighted fraction of severe
incidents, and the forest averages the leaf values. The trees are trained as regression trees on
that fraction. A split's variance reduction is half its Gini impurity reduction, so the splits and
feature importances match those of the Gini criterion.

Spark's classifier would merge leaves on the same side of 0.5, losing the difference between 0.1
and 0.4 that determines whether an alert is raised.
"""

import functools
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
)

from beatwatch.functions.columns import to_indicator, evaluate_once
from beatwatch.model.encoding import VECTOR_COL, Encoding
from beatwatch.model.evaluation import LABEL_COL, PROBABILITY_COL
from beatwatch.model.growing import grow_forests
from beatwatch.model.inputs import (
    CLASSES,
    DEFAULT_SETTINGS,
    TARGET,
    ModelSettings,
    model_input,
)
from beatwatch.model.sampling import compute_balanced_weights
from beatwatch.model.trees import Trees, Voters, votes
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.session import cores, skew_threshold
from beatwatch.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted feature encoding, random forest and alert threshold.

    ``voters`` holds the trees in the format used for inference. A model trained on empty input has
    no ``forest`` or ``voters``. It predicts 0.5 for every incident, so it defaults to alerting.
    """

    encoding: Encoding
    forest: RandomForestRegressionModel | None
    threshold: float
    voters: Voters | None = field(repr=False, compare=False)

    @staticmethod
    def fit(
        features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> "SeverityModel":
        with training_set(features, settings) as train_set:
            return train_set.fit(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        metadata_json = files.read_text(spark, f"{path}/model.json")
        if not metadata_json:
            raise FileNotFoundError(f"No complete model at {path}")
        metadata = json.loads(metadata_json)
        encoding = Encoding.from_dict(metadata["encoding"])
        forest = None
        voters = None
        if metadata["trees"]:
            forest = RandomForestRegressionModel.load(f"{path}/forest")
            voters = Voters.load(spark, f"{path}/forest", encoding)
        return cls(encoding, forest, metadata["threshold"], voters)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. Metadata is cleared first and written last, so a partial save never loads."""
        files.write_text(spark, f"{path}/model.json", "")
        if self.forest:
            self.forest.write().overwrite().save(f"{path}/forest")
        metadata = {
            "threshold": self.threshold,
            "trees": self.forest.getNumTrees if self.forest else 0,
            "encoding": self.encoding.to_dict(),
        }
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    def score(self, df: DataFrame, expected_rows: int = 0) -> DataFrame:
        """Add the predicted target and probability, and rename the target to ``actual_target``.

        Small inputs are scored without a shuffle, which also works for streaming. For large inputs,
        each distinct feature pattern is scored once and joined back, so duplicates are cheap.
        """
        spark = df.sparkSession
        if expected_rows > skew_threshold(spark):
            features = self.encoding.features
            join_key = struct(*features).alias("_pattern")
            patterns_df = (
                df.select(*features).distinct().repartition(cores(spark), *features)
            )
            scored_patterns_df = self._with_probability(
                patterns_df.sortWithinPartitions(*features)
            )
            lookup_df = scored_patterns_df.select(join_key, PROBABILITY_COL)
            scored_df = join_lookup(df.select("*", join_key), lookup_df, ["_pattern"])
        else:
            scored_df = self._with_probability(df)
        prediction = to_indicator(col(PROBABILITY_COL) > self.threshold).alias(
            "predicted_target"
        )
        return scored_df.select(
            *df.columns, prediction, PROBABILITY_COL
        ).withColumnRenamed(TARGET, LABEL_COL)

    def score_counted(self, patterns_df: DataFrame) -> DataFrame:
        """Score ``count_feature_patterns`` output, returning probabilities and per-class counts."""
        return unpivot_class_counts(self._with_probability(patterns_df))

    def importances(self) -> dict[str, float]:
        """Return the normalized Gini importance of each feature vector slot."""
        slot_names = self.encoding.slot_names
        if not self.forest:
            return dict.fromkeys(slot_names, 0.0)
        return dict(
            zip(
                slot_names,
                self.forest.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        if not self.forest:
            return df.withColumn(PROBABILITY_COL, lit(0.5))
        encoded_df = self.encoding.codes(df, *df.columns)
        feature_cols = encoded_df.columns[: len(self.encoding.features)]
        scored_df = encoded_df.withColumn(
            "_votes", _predict_mean_probability(self.voters, feature_cols)
        )

        # Clamp to [0, 1]: rounding error in the weighted sums can push the mean just out of range.
        return scored_df.withColumn(
            PROBABILITY_COL, evaluate_once(expr("greatest(0D, least(_votes, 1D))"))
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training examples, weighted by ``mild`` and ``severe`` incident counts, and their encoding."""

    encoding: Encoding
    examples: DataFrame
    class_sizes: Mapping[int, int]

    def fit(self, settings: ModelSettings) -> SeverityModel:
        forests = self._grow(settings, [(settings.max_depth, settings.balanced)])
        if not forests:
            return SeverityModel(self.encoding, None, settings.threshold, None)
        params = {
            "featuresCol": VECTOR_COL,
            "predictionCol": "_votes",
            "seed": settings.seed,
        }
        forest = forests[0].to_model(
            self.examples.sparkSession, settings.max_depth, **params
        )
        voters = forests[0].to_voters(settings.max_depth)
        return SeverityModel(self.encoding, forest, settings.threshold, voters)

    def try_out(
        self,
        settings: ModelSettings,
        variants: Sequence[tuple[int, bool]],
        patterns_df: DataFrame,
    ) -> DataFrame:
        """Score ``count_feature_patterns`` output with one forest per ``(max_depth, balanced)`` pair.

        ``variant`` is the pair's index. All forests share the training passes and one scoring pass.
        """
        forests = self._grow(settings, variants)
        if not forests:
            variant_idx = explode(lit(list(range(len(variants)))))
            return patterns_df.withColumn("variant", variant_idx).withColumn(
                PROBABILITY_COL, lit(0.5)
            )
        predictors = [
            forest.to_voters(depth) for forest, (depth, _) in zip(forests, variants)
        ]
        count_cols = ["incidents", "severe"]
        scored_df = self.encoding.codes(patterns_df, *count_cols).mapInArrow(
            functools.partial(votes, predictors, count_cols),
            "incidents long, severe long, forest long, share double",
        )
        return scored_df.toDF(*count_cols, "variant", PROBABILITY_COL)

    def _grow(
        self, settings: ModelSettings, variants: Sequence[tuple[int, bool]]
    ) -> list[Trees]:
        """Train each variant's trees to the largest requested depth. Return ``[]`` for empty input."""
        if not any(self.class_sizes.values()):
            log.warning(
                "No rows to train on; the model will give every incident even odds"
            )
            return []
        class_weights = compute_balanced_weights(self.class_sizes)
        weightings = {
            balanced: tuple(
                class_weights.get(label, 1.0) if balanced else 1.0 for label in CLASSES
            )
            for _, balanced in variants
        }
        hyperparams = settings.trees, max(depth for depth, _ in variants), settings.seed
        forests = grow_forests(
            self.examples, self.encoding, list(weightings.values()), *hyperparams
        )
        return [forests[list(weightings).index(balanced)] for _, balanced in variants]


def count_feature_patterns(features: DataFrame, settings: ModelSettings) -> DataFrame:
    """Count total and severe incidents per pattern (distinct combination of feature values)."""
    return (
        model_input(features, settings)
        .groupBy(*settings.features)
        .agg(count("*").alias("incidents"), F.sum(TARGET).alias("severe"))
    )


def prepare_scoring_patterns(features: DataFrame, settings: ModelSettings) -> DataFrame:
    """Repartition pattern counts across cores, then sort and checkpoint them to speed up scoring."""
    counts_df = count_feature_patterns(features, settings)
    partitioned_df = counts_df.repartition(
        cores(features.sparkSession), *settings.features
    )
    return checkpoint_with_stats(
        partitioned_df.sortWithinPartitions(*settings.features)
    ).compact


def unpivot_class_counts(patterns_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot scored pattern counts to one row per class, dropping rows with zero ``incidents``."""
    stack_expr = (
        f"stack(2, 0, incidents - severe, 1, severe) AS ({LABEL_COL}, incidents)"
    )
    return patterns_df.selectExpr(
        *passthrough_cols, PROBABILITY_COL, stack_expr
    ).filter("incidents > 0")


@contextmanager
def training_set(features: DataFrame, settings: ModelSettings) -> Iterator[TrainingSet]:
    """Fit the encoding and aggregate the rows into weighted examples for one or more forests.

    The features have low cardinality, so the number of patterns is bounded for any input size.
    One scan counts them, and the many training passes read only the aggregated patterns.

    Trees bootstrap examples rather than incidents. Each pattern is split into equally weighted
    examples, one per binary digit of its count, regardless of table size. A pattern seen once is
    a single example, and more frequent patterns are out-of-bag for fewer trees.
    """
    counts_df = count_feature_patterns(features, settings)
    patterns = checkpoint_with_stats(
        counts_df, total=F.sum("incidents"), severe=F.sum("severe")
    )
    total_count, severe_count = (value or 0 for value in patterns.stats.values())
    encoding = Encoding.fit(patterns.frame, settings, weight="incidents")

    example_count = length(F.bin("incidents"))
    weight_cols = {
        "mild": expr("incidents - severe") / example_count,
        "severe": col("severe") / example_count,
    }
    examples_df = (
        patterns.frame.withColumns(weight_cols)
        .withColumn("piece", explode(sequence(lit(1), example_count)))
        .select(*settings.features, *weight_cols)
    )
    yield TrainingSet(
        encoding, examples_df, {0: total_count - severe_count, 1: severe_count}
    )


def _predict_mean_probability(voters: Voters, feature_cols: Sequence[str]) -> Column:
    @arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        if any(pc.is_nan(column).true_count for column in columns):
            raise ValueError("A row with a feature that is NaN cannot be scored")
        return pa.array(voters.mean_shares(columns))

    return predict_batch(*feature_cols)
