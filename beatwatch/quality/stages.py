"""Row and column counts for each pipeline stage, from the source table to the model input."""

from pyspark.sql import DataFrame

from beatwatch import schemas
from beatwatch.model.inputs import model_input
from beatwatch.operators.cleaning import clean
from beatwatch.operators.extracts import raw_extract
from beatwatch.operators.features import count_by_place, with_flags, with_risk
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.tables import CountedFrame, create_small_frame

STAGE_SHAPES_SCHEMA = schemas.struct(
    stage=schemas.TEXT,
    stage_order=schemas.INT,
    row_count=schemas.LONG,
    column_count=schemas.INT,
    rows_dropped=schemas.LONG,
)


def stage_shapes(source_df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Dry-run the pipeline and count each stage's output rows without writing any output."""
    place_counts = checkpoint_with_stats(
        count_by_place(clean(raw_extract(source_df), rules))
    )
    transforms = {
        "source": lambda df: df,
        "raw": raw_extract,
        "cleaned": lambda df: clean(df, rules),
        "features": lambda df: with_risk(with_flags(df, rules), place_counts, rules),
        "model_input": model_input,
    }
    outputs: dict[str, CountedFrame] = {}
    stage_df = source_df
    for name, transform in transforms.items():
        outputs[name] = CountedFrame(transform(stage_df))
        stage_df = outputs[name].frame
    stage_df.select().write.format("noop").mode("overwrite").save()

    rows = []
    previous_shape = outputs["source"].shape
    for order, (name, output) in enumerate(outputs.items(), start=1):
        shape = output.shape
        rows.append(
            (name, order, shape.rows, shape.columns, previous_shape.rows - shape.rows)
        )
        previous_shape = shape
    return create_small_frame(source_df.sparkSession, rows, STAGE_SHAPES_SCHEMA)
