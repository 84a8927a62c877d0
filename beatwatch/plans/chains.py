"""Run jobs sequentially as a resumable pipeline.

Each stage writes a small completion record next to its output. The record is cleared before the
stage starts and written when it finishes, and it includes the upstream stage's run id. Output is
therefore reused only if it is complete and was built from the current upstream output.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from beatwatch.model.inputs import DEFAULT_SETTINGS, ModelSettings
from beatwatch.plans import cleaning, export, features, ingestion, loading, training
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources import files

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], Report]]


class StageFailed(RuntimeError):
    def __init__(self, stage: str):
        super().__init__(f"Stage {stage!r} failed; the stages after it did not run")
        self.stage = stage


def run_all(
    spark: SparkSession,
    source: str,
    output: str,
    resume: bool = False,
    rules: RiskRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
    table_format: str = "parquet",
    lenient: bool = False,
) -> Report:
    """Build the dashboard from the publisher's table: ingest, clean, features, train and export."""
    options = (lenient, rules, settings, table_format)
    stages = {
        "ingest": lambda: ingestion.run(spark, source, output),
        **_stages_from_raw(spark, OutputLayout(output).raw_csv, output, *options),
    }
    return run_stages(spark, stages, output, (source, *options), resume)


def run_dumps(
    spark: SparkSession,
    dumps: str,
    output: str,
    resume: bool = False,
    rules: RiskRules = DEFAULT_RULES,
    settings: ModelSettings = DEFAULT_SETTINGS,
    table_format: str = "parquet",
    lenient: bool = False,
) -> Report:
    """Build the dashboard from user-supplied CSV files: load, clean, features, train and export."""
    options = (lenient, rules, settings, table_format)
    stages = {
        "load": lambda: loading.load_dumps(spark, dumps, output),
        **_stages_from_raw(
            spark, OutputLayout(output).raw_from_dumps, output, *options
        ),
    }
    return run_stages(spark, stages, output, (dumps, *options), resume)


def run_downloads(
    spark: SparkSession,
    downloads: str,
    output: str,
    resume: bool = False,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Build the risk summaries from downloaded files: load, clean, features and summarise."""
    stages = download_stages(spark, downloads, output, rules)
    return run_stages(spark, stages, output, inputs=(downloads, rules), resume=resume)


def download_stages(
    spark: SparkSession, downloads: str, output: str, rules: RiskRules = DEFAULT_RULES
) -> Stages:
    layout = OutputLayout(output)
    return {
        "load": lambda: loading.run(spark, downloads, output),
        "clean": lambda: cleaning.run(spark, layout.raw, output, rules=rules),
        "features": lambda: features.build(spark, layout.cleaned, output, rules),
        "summarise": lambda: features.summarise(spark, layout.features, output),
    }


def run_stages(
    spark: SparkSession,
    stages: Stages,
    output: str,
    inputs: object,
    resume: bool = False,
) -> Report:
    """Run the stages in order, stopping at the first failure.

    With ``resume``, skip stages completed by an earlier run with the same ``inputs``.
    """
    results = {}
    upstream_id = repr(inputs)
    for name, stage in stages.items():
        record_path = f"{OutputLayout(output).stage_records}/{name}.json"
        record = _read_stage_record(spark, record_path) if resume else {}
        skipped = record.get("made_from") == upstream_id
        if not skipped:
            files.write_text(spark, record_path, "")
            try:
                report = stage().to_dict()
            except Exception as error:
                raise StageFailed(name) from error
            record = {
                "made_from": upstream_id,
                "run": uuid.uuid4().hex,
                "report": report,
            }
            files.write_text(spark, record_path, json.dumps(record))
        results[name] = {"status": "skipped" if skipped else "ran"} | record["report"]
        log.info("Stage %s: %s", name, results[name]["status"])
        upstream_id = record["run"]
    return Report(details={"stages": results})


def _stages_from_raw(
    spark: SparkSession,
    raw_path: str,
    output: str,
    lenient: bool,
    rules: RiskRules,
    settings: ModelSettings,
    table_format: str,
) -> Stages:
    layout = OutputLayout(output)
    cleaned_path = layout.cleaned_lenient if lenient else layout.cleaned
    return {
        "clean": lambda: cleaning.run(
            spark, raw_path, output, lenient, rules, table_format
        ),
        "features": lambda: features.run(
            spark, cleaned_path, output, rules, table_format
        ),
        "train": lambda: training.run(
            spark, layout.features, output, settings, table_format
        ),
        "export": lambda: export.run(
            spark, layout.features, layout.predictions, output
        ),
    }


def _read_stage_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a stage record. A missing, empty or truncated one yields ``{}``, meaning incomplete."""
    try:
        return json.loads(files.read_text(spark, path) or "")
    except json.JSONDecodeError:
        return {}
