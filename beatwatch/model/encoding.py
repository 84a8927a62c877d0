"""Build feature vectors: impute nulls, standardize numeric features, one-hot encode categories.

All parameters are fitted from per-feature value counts. These need one scan and a small
shuffle, and give the exact median and population standard deviation, whereas ``pyspark.ml``'s
``Imputer`` approximates the median and its ``StandardScaler`` uses the sample standard deviation.
"""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile,
    row_number,
    size,
    sqrt,
    when,
)

from beatwatch.model.inputs import DEFAULT_SETTINGS, ModelSettings
from beatwatch.operators.materialize import collect_bounded, checkpoint_with_stats
from beatwatch.operators.values import value_counts
from beatwatch.session import max_categories

VECTOR_COL = "feature_vector"


def count_feature_values(
    df: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the rows for each value of each feature, optionally weighted."""
    row_count = F.sum(weight) if weight else count("*")
    counts_df = value_counts(df, features, row_count.alias("rows"))
    return counts_df.withColumnRenamed("column_name", "feature")


def compute_numeric_statistics(
    counts_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's median (``fill_value``) and its post-imputation mean and ``scale``."""
    values_df = counts_df.filter(col("feature").isin(list(features))).selectExpr(
        "feature", "coalesce(real, double(whole)) AS value", "rows"
    )
    feature_window = Window.partitionBy("feature")
    value, row_count = col("value"), col("rows")
    imputed_df = (
        values_df.withColumn(
            "fill_value", percentile(value, 0.5, row_count).over(feature_window)
        )
        .withColumn("value", coalesce(value, "fill_value"))
        .withColumn(
            "mean_value",
            F.sum(value * row_count).over(feature_window)
            / F.sum(row_count).over(feature_window),
        )
        .filter(value.isNotNull())
    )
    stddev = sqrt(
        F.sum(row_count * (value - col("mean_value")) ** 2) / F.sum(row_count)
    )
    scale = when(F.min(value) < F.max(value), stddev).otherwise(1.0)
    return imputed_df.groupBy("feature", "fill_value", "mean_value").agg(
        scale.alias("scale")
    )


def vocabulary(
    counts_df: DataFrame, features: Sequence[str], first_slot: int
) -> DataFrame:
    """Assign each category a vector slot. Nulls are imputed with the mode (smallest on ties)."""
    feature_window = Window.partitionBy("feature")
    sort_cols = ["whole", "real", "text"]
    null_count = F.sum(when(col("is_null"), col("rows")).otherwise(0)).over(
        feature_window
    )
    is_mode = row_number().over(feature_window.orderBy(desc("rows"), *sort_cols)) == 1
    feature_position = array_position(
        lit(list(features)).cast("array<string>"), col("feature")
    )
    slot = row_number().over(Window.orderBy(feature_position, *sort_cols)) + (
        first_slot - 1
    )
    return (
        counts_df.filter(col("feature").isin(list(features)))
        .withColumn("gaps", null_count)
        .filter(~col("is_null"))
        .withColumn("is_fill_value", is_mode)
        .withColumn("slot", slot)
        .selectExpr(
            "feature",
            "coalesce(string(whole), string(real), text) AS category",
            "is_fill_value",
            "rows + if(is_fill_value, gaps, 0) AS row_count",
            "slot",
        )
    )


@dataclass(frozen=True)
class NumericScaling:
    """Imputation and scaling parameters. Defaults apply to features with no values at fit time."""

    feature: str
    fill_value: float = 0.0
    mean_value: float = 0.0
    scale: float = 1.0


@dataclass(frozen=True)
class CategoricalEncoding:
    feature: str
    values: list[str]
    fill_value: str | None


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding. Vectors hold the numeric slots followed by the one-hot slots."""

    numeric: list[NumericScaling]
    categorical: list[CategoricalEncoding]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
        weight: str | None = None,
    ) -> "Encoding":
        counts_df = checkpoint_with_stats(
            count_feature_values(df, settings.features, weight)
        ).compact
        statistics = compute_numeric_statistics(counts_df, settings.numeric).collect()
        scalings = {row.feature: NumericScaling(*row) for row in statistics}
        vocabulary_df = vocabulary(
            counts_df, settings.categorical, len(settings.numeric)
        )
        entries = collect_bounded(
            vocabulary_df, max_categories(df.sparkSession), "categories"
        )
        entries.sort(key=lambda row: row.slot)

        def build_categorical_encoding(name: str) -> CategoricalEncoding:
            feature_entries = [entry for entry in entries if entry.feature == name]
            fill_value = next(
                (entry.category for entry in feature_entries if entry.is_fill_value),
                None,
            )
            return CategoricalEncoding(
                name, [entry.category for entry in feature_entries], fill_value
            )

        numeric = [
            scalings.get(name, NumericScaling(name)) for name in settings.numeric
        ]
        return cls(
            numeric, [build_categorical_encoding(name) for name in settings.categorical]
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "Encoding":
        return cls(
            [NumericScaling(**entry) for entry in data["numeric"]],
            [CategoricalEncoding(**entry) for entry in data["categorical"]],
        )

    def to_dict(self) -> dict[str, Any]:
        return dataclasses.asdict(self)

    @property
    def features(self) -> list[str]:
        return [spec.feature for spec in (*self.numeric, *self.categorical)]

    @property
    def slot_names(self) -> list[str]:
        return [f"num__{spec.feature}" for spec in self.numeric] + [
            f"cat__{spec.feature}_{value}"
            for spec in self.categorical
            for value in spec.values
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column. Categories unseen at fit time are encoded as all zeros."""
        scaled_cols = self._scaled()
        encoded_df, one_hot_cols = self._with_one_hot(df.withColumns(scaled_cols))
        assembler = VectorAssembler(
            inputCols=[*scaled_cols, *one_hot_cols], outputCol=VECTOR_COL
        )
        return assembler.transform(encoded_df).select(*df.columns, VECTOR_COL)

    def codes(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return a compact encoding: scaled numeric values followed by category indices."""
        index_cols = (
            (
                col(f"_index_{spec.feature}")
                if spec.values
                else lit(0.0).alias(f"_void_{i}")
            )
            for i, spec in enumerate(self.categorical)
        )
        scaled_cols = self._scaled()
        return self._with_indices(df.withColumns(scaled_cols)).select(
            *scaled_cols, *index_cols, *passthrough_cols
        )

    def describe(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Expand each vector into its numeric values and each categorical feature's active slot."""
        slots = col("slots")
        columns = [
            slots[i].alias(f"num_{spec.feature}") for i, spec in enumerate(self.numeric)
        ]
        offset = len(self.numeric)
        for spec in self.categorical:
            position = array_position(
                F.slice(slots, offset + 1, len(spec.values)), 1.0
            ).cast("int")
            columns.append(
                when(position > 0, position + (offset - 1)).alias(
                    f"{spec.feature}_slot"
                )
            )
            offset += len(spec.values)
        vectors_df = self.transform(df).select(
            *passthrough_cols, vector_to_array(VECTOR_COL).alias("slots")
        )
        return vectors_df.select(
            *passthrough_cols, *columns, size(slots).alias("vector_size")
        )

    def _scaled(self) -> dict[str, Column]:
        return {
            f"_scaled_{spec.feature}": (
                (coalesce(spec.feature, lit(spec.fill_value)) - spec.mean_value)
                / spec.scale
            )
            for spec in self.numeric
        }

    def _with_indices(self, df: DataFrame) -> DataFrame:
        for spec in self.categorical:
            if spec.values:
                label_col = f"_label_{spec.feature}"
                index_col = f"_index_{spec.feature}"
                imputed = coalesce(
                    col(spec.feature).cast("string"), lit(spec.fill_value)
                )
                indexer = StringIndexerModel.from_labels(
                    spec.values, label_col, index_col, "keep"
                )
                df = indexer.transform(df.withColumn(label_col, imputed))
        return df

    def _with_one_hot(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        nonempty_specs = [spec for spec in self.categorical if spec.values]
        if not nonempty_specs:
            return df, []
        index_cols, one_hot_cols = (
            [f"_{prefix}_{spec.feature}" for spec in nonempty_specs]
            for prefix in ("index", "one_hot")
        )
        indexed_df = self._with_indices(df)

        # Unseen values map to an extra final index, which the encoder drops via dropLast.
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
        )
        return encoder.fit(indexed_df).transform(indexed_df), one_hot_cols
