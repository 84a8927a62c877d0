"""Streaming jobs that score deliveries with the risk formula or the severity model."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatwatch import schemas
from beatwatch.model.forest import SeverityModel
from beatwatch.model.inputs import TARGET
from beatwatch.operators.deliveries import get_valid_deliveries
from beatwatch.operators.features import PLACE_COLUMNS, count_by_place, with_risk
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.batch_tables import BatchTable
from beatwatch.streaming.job import StreamJob

_DELIVERY_KEYS = schemas.struct(delivery_id=schemas.LONG, id=schemas.LONG)
_PLACE_COUNTS = schemas.struct(
    **dict.fromkeys((*PLACE_COLUMNS, "crime_count"), schemas.LONG)
)

RISK_SCORES = schemas.struct(
    _DELIVERY_KEYS,
    district_crime_count=schemas.LONG,
    community_crime_count=schemas.LONG,
    risk_score=schemas.DOUBLE,
)
MODEL_SCORES = schemas.struct(
    _DELIVERY_KEYS,
    district=schemas.LONG,
    actual_target=schemas.INT,
    predicted_probability=schemas.DOUBLE,
    is_alert=schemas.BOOLEAN,
)


class RiskScores(StreamJob):
    """Appends a risk score per delivery, using incident frequencies from the cleaned ``history``.

    The frequencies are persisted with the first batch and reused by later runs, so scores stay
    comparable and a restart does not rescan the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        rules: RiskRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        self.history = history
        self.rules = rules
        self.scores = BatchTable(spark, f"{self.output}/scores", RISK_SCORES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_columns = ["id", *PLACE_COLUMNS, "severity_score", "high_risk_time"]
        return get_valid_deliveries(stream_df, required_columns, self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_id, with_risk(batch_df, self._frequencies, self.rules))

    def result(self) -> DataFrame:
        return self.scores.read()

    @functools.cached_property
    def _frequencies(self) -> CheckpointedFrame:
        frequency_table = BatchTable(
            self.spark, f"{self.output}/frequencies", _PLACE_COUNTS
        )
        frequency_table.replace(0, count_by_place(self.history))
        return checkpoint_with_stats(frequency_table.read())


class ModelAlerts(StreamJob):
    """Appends a saved model's prediction per delivery to ``scores``, and alerts to ``alerts``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: str,
        rules: RiskRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        self.model = SeverityModel.load(spark, model)
        self.rules = rules
        self.scores = BatchTable(spark, f"{self.output}/scores", MODEL_SCORES)
        self.alerts = BatchTable(spark, f"{self.output}/alerts", MODEL_SCORES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_columns = ["id", "district", TARGET, *self.model.encoding.features]
        return get_valid_deliveries(stream_df, required_columns, self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's scores and alerts.

        Alerts are filtered from the persisted scores, so the model is sent to the tasks only once.
        """
        scored_df = self.model.score(batch_df)
        flagged_df = scored_df.withColumn("is_alert", col("predicted_target") == 1)
        self.scores.append(batch_id, flagged_df)
        self.alerts.append(
            batch_id, self.scores.read_batches([batch_id]).filter("is_alert")
        )

    def result(self) -> DataFrame:
        return self.scores.read()
