"""Input features and configuration for the severity model."""

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TARGET = "high_severity_target"
CLASSES = (0, 1)

# Model features: incident location and time, plus the arrest and domestic flags.
FEATURES = (
    "district",
    "community_area",
    "crime_hour",
    "crime_month",
    "crime_dayofweek",
    "time_bucket",
    "arrest_flag",
    "domestic_flag",
    "is_weekend",
    "high_risk_time",
)
CATEGORICAL_FEATURES = ("district", "community_area", "time_bucket")

# Columns that determine the target or are derived from it.
LEAKAGE_COLUMNS = ("primary_type", "severity_score", "risk_score", TARGET)

# Well below 0.5, because a missed severe incident costs more than a false positive.
ALERT_THRESHOLD = 0.3


class LeakageError(ValueError):
    """Raised when a model feature would leak the target."""


def validate_no_leakage(features: Iterable[str]) -> None:
    leaking_cols = [name for name in features if name in LEAKAGE_COLUMNS]
    if leaking_cols:
        raise LeakageError(
            f"These columns give the target away: {', '.join(leaking_cols)}"
        )


@dataclass(frozen=True)
class ModelSettings:
    """Features and hyperparameters of the forest. Non-categorical features are treated as numeric."""

    features: tuple[str, ...] = FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    trees: int = 150
    max_depth: int = 12
    seed: int = 42
    balanced: bool = True
    threshold: float = ALERT_THRESHOLD
    test_share: Fraction = Fraction(1, 5)

    def __post_init__(self):
        validate_no_leakage(self.features)
        unknown_cols = [name for name in self.categorical if name not in self.features]
        if unknown_cols:
            raise ValueError(
                f"Categorical, but not among the features: {', '.join(unknown_cols)}"
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.categorical)


DEFAULT_SETTINGS = ModelSettings()


def model_input(
    features: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Select the ``carry`` columns, model features and target from rows with a non-null target."""
    labelled_df = features.filter(col(TARGET).isNotNull())
    return labelled_df.select(*carry, *settings.features, col(TARGET).cast("int"))
