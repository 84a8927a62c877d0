"""End-to-end tests for the batch jobs and CLI, asserting on their output files."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pandas
import pytest

from beatwatch import catalog, cli, datasets, schemas
from beatwatch.model.inputs import FEATURES, ModelSettings
from beatwatch.plans import (
    chains,
    cleaning,
    export,
    features,
    refresh,
    training,
    upsert,
)
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.plans.versioning import VersionHistory
from beatwatch.reports import summaries
from beatwatch.sources import tables
from beatwatch.sources.batch_tables import BatchTable
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import (
    make_delivery,
    make_download,
    frame,
    make_incident,
    make_withdrawal,
)


def read_lines(directory):
    """Read the rows of a published table with the standard library CSV reader."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write 600 valid incidents, one dropped by cleaning and two filtered out by ingestion."""
    rows = made_up.generate_learnable_incidents(600)
    rows += [
        make_incident(601, primary_type=""),
        make_incident(602, year=2022),
        make_incident(603, latitude=None),
    ]
    path = tmp_path_factory.mktemp("source") / "records.parquet"
    return made_up.write(path, map(made_up.typed, rows), schemas.TYPED_RAW)


@pytest.mark.parametrize("table_format", tables.TABLE_FORMATS)
def test_run_all_executes_full_pipeline(spark, command, source, tmp_path, table_format):
    args = ["run-all", source, tmp_path, "--trees", 8, "--table-format", table_format]
    stages = command(*args)["stages"]
    assert list(stages) == ["ingest", "clean", "features", "train", "export"]
    assert len(stages["ingest"]["preview"]) == 5
    assert stages["clean"]["shapes"]["raw"] == {"rows": 601, "columns": 14}
    assert stages["features"]["shapes"]["cleaned"] == {"rows": 600, "columns": 24}
    assert stages["export"]["shapes"]["main"] == {"rows": 600, "columns": 30}
    train_report = stages["train"]
    assert len(train_report["sample_probabilities"]) == 10
    assert (
        0
        <= train_report["min_probability"]
        <= min(train_report["sample_probabilities"])
    )

    layout = OutputLayout(tmp_path)
    assert all(
        any(Path(table).glob(f"*.{table_format}"))
        for table in (layout.cleaned, layout.features)
    )
    for directory, expected_summaries in [
        (layout.curated, summaries.CURATED + summaries.RISK),
        (layout.dashboard, summaries.DASHBOARD),
    ]:
        for summary in expected_summaries:
            rows = read_lines(f"{directory}/{summary.name}")
            assert list(rows[0]) == summary.schema.names
            total = sum(int(row["crime_count"]) for row in rows)
            assert total == 600 or not summary.keeps_null_key

    predictions = read_lines(f"{layout.dashboard}/predictions")
    prediction_cols = ["actual_target", "predicted_target", "predicted_probability"]
    assert len(predictions) == 120 and list(predictions[0]) == [
        *FEATURES,
        *prediction_cols,
    ]
    assert read_lines(layout.metrics)[0]["test_rows"] == "120"
    assert len(read_lines(layout.class_report)) == 4
    assert read_lines(layout.importances)[0]["feature"] == "cat__district_1"

    overview = export.district_overview(spark, layout.root).collect()
    assert {row.district for row in overview} == {1, 2, 3, 4, None}
    assert sum(row.test_rows for row in overview) == 120
    assert sum(row.alert_rows for row in overview) == sum(
        row["predicted_target"] == "1" for row in predictions
    )

    mtimes_before = get_file_mtimes(tmp_path)
    resumed_stages = command(*args, "--resume")["stages"]
    assert {stage["status"] for stage in resumed_stages.values()} == {"skipped"}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerun_overwrites_only_its_own_tables(command, tmp_path):
    output_dir = tmp_path / "output"
    initial_rows = [make_incident(id, primary_type=f"TYPE {id % 3}") for id in range(7)]
    command("clean", made_up.write(tmp_path / "many.parquet", initial_rows), output_dir)
    counts = [
        row["crime_count"] for row in read_lines(output_dir / "curated/crime_by_type")
    ]
    assert counts == ["3", "2", "2"]

    (output_dir / "notes.txt").write_text("mine")
    rerun_path = made_up.write(
        tmp_path / "few.parquet", [make_incident(), make_incident(date="2024-01-03")]
    )
    assert command("clean", rerun_path, output_dir)["shapes"]["cleaned"] == {
        "rows": 1,
        "columns": 24,
    }
    assert (
        command("clean", rerun_path, output_dir, "--lenient")["shapes"]["cleaned"][
            "rows"
        ]
        == 2
    )
    assert read_lines(output_dir / "curated/crime_by_type") == [
        {"primary_type": "THEFT", "crime_count": "1"}
    ]
    assert (output_dir / "notes.txt").read_text() == "mine"


def test_missing_column_fails_job_before_any_write(spark, tmp_path, capsys):
    frame(spark, [make_incident()]).drop("date").write.parquet(str(tmp_path / "raw"))
    assert (
        cli.main(
            ["clean", str(tmp_path / "raw"), str(tmp_path / "output"), "--lenient"]
        )
        == 1
    )
    assert "lacks required columns: date" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_loads_rules_from_file(command, tmp_path):
    (tmp_path / "rules.json").write_text('{"severity_tiers": {"3": ["THEFT"]}}')
    raw_path = made_up.write(tmp_path / "raw.parquet", [make_incident()])
    command("clean", raw_path, tmp_path, "--rules", tmp_path / "rules.json")
    assert (
        read_lines(tmp_path / "curated/crime_by_district")[0]["avg_severity"] == "3.0"
    )


def test_ingestion_respects_row_cap(command, source, tmp_path):
    assert command("ingest", source, tmp_path, "--cap", 9)["shapes"]["raw"]["rows"] == 9
    assert {row["date"][:7] for row in read_lines(tmp_path / "raw_csv")} == {"2023-01"}


def test_ingestion_reads_csv_dump(command, tmp_path):
    dates = [
        "2024-02-01T00:00:00.000",
        "0 days ago",
        "2024-01-31",
        "2024-01-31T00:00:00.001",
    ]
    rows = [make_incident(id, date=date) for id, date in enumerate(dates)] + [
        make_incident(9, year=2022)
    ]
    (tmp_path / "dump.csv").write_text(made_up.to_csv_text(rows))
    command("ingest", tmp_path / "dump.csv", tmp_path, "--cap", 2)
    assert [row["date"] for row in read_lines(tmp_path / "raw_csv")] == dates[2:]


def test_quarantine_counts_rejections_by_reason(spark, tmp_path):
    rows = [
        make_incident(),
        make_incident(date="", latitude=None),
        make_incident(date="", primary_type=None),
    ]
    raw_path = made_up.write(tmp_path / "raw.parquet", rows)
    report = cleaning.quarantine(spark, raw_path, str(tmp_path))
    assert report.shapes == {"rejected": (2, 15)}
    counts = {
        reason: count for reason, count in report.details["reasons"].items() if count
    }
    assert counts == {"date_unreadable": 2, "type_missing": 1, "latitude_missing": 1}


def test_cli_lists_all_queries_and_writes_query_result(
    command, hostile_data, tmp_path, capsys
):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *catalog.QUERIES
    ]
    command(
        "query", "weekday_hour_heatmap", hostile_data, tmp_path, "--table-format", "csv"
    )
    assert len(read_lines(tmp_path / "weekday_hour_heatmap")) == 168


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert "output" in capsys.readouterr().out


def test_training_skips_unlabelled_rows_and_tolerates_importances_write_failure(
    spark, hostile_data, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("No space left")

    features_df = datasets.features(spark, hostile_data).replace(
        1, None, ["high_severity_target"]
    )
    tables.write_parquet(features_df, str(tmp_path / "features"))
    args = spark, str(tmp_path / "features"), str(tmp_path), ModelSettings(trees=2)
    first_run = training.run(*args, keep_split=True)
    assert (
        first_run.shapes["split"].rows
        == features_df.where("high_severity_target = 0").count()
    )
    assert read_lines(OutputLayout(tmp_path).importances)

    monkeypatch.setattr(training, "write_importances", fail_write)
    rerun = training.run(*args)
    assert (
        "No space" in rerun.details["importances_failed"]
        and "predictions" in rerun.shapes
    )
    assert (
        read_lines(OutputLayout(tmp_path).importances) == []
        and rerun.shapes["split"].rows == 0
    )


def test_cleaning_pandas_csv_export_matches_source_table(
    spark, command, tiny_data, tmp_path
):
    incidents_pdf = pandas.read_parquet(datasets.get_table_path(tiny_data, "incidents"))
    (tmp_path / "raw").mkdir()
    incidents_pdf.to_csv(tmp_path / "raw/copy.csv")
    command("clean", tmp_path / "raw", tmp_path)
    assert ".0," in (tmp_path / "raw/copy.csv").read_text()
    columns = "id", "beat", "district", "ward", "community_area", "year", "latitude"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cleaned")).select(*columns).collect(),
        datasets.cleaned(spark, tiny_data)
        .where("primary_type != ''")
        .select(*columns)
        .collect(),
    )


@pytest.mark.parametrize(
    "name, first_stage", [("run-all", "ingest"), ("run-dumps", "load")]
)
def test_lenient_pipeline_accounts_for_every_dump_record(
    spark, command, tmp_path, name, first_stage
):
    rows = [
        make_incident(id, date="2024-03-09 21:15:00", district="7.0") for id in range(9)
    ]
    csv_text = made_up.to_csv_text(
        [*rows, make_incident(9, district="7.5", ward="n/a")]
    )
    malformed_line = (
        made_up.to_csv_text([make_incident(10)])
        .splitlines()[1]
        .replace("BICYCLE", "BIKE, RED")
    )
    (tmp_path / "dump.csv").write_text(csv_text + malformed_line)
    layout = OutputLayout(tmp_path / "output")

    stages = command(
        name, tmp_path / "dump.csv", layout.root, "--lenient", "--trees", 2
    )["stages"]
    unreadable_counts = stages[first_stage]["unreadable_values"]
    assert {column for column, count in unreadable_counts.items() if count} == {
        "district",
        "ward",
    }
    assert stages[first_stage]["shapes"]["bad_records"]["rows"] == 1
    [bad_row] = spark.read.parquet(layout.bad_records).collect()
    assert (bad_row.record_number, bad_row.record, bad_row.reason) == (
        11,
        malformed_line,
        "field_count",
    )
    assert dict(export.count_lenient_only_dates(spark, layout.root).collect()) == {
        7: 9,
        None: 0,
    }


def test_harmonize_reports_dropped_records(spark, command, tmp_path):
    report = {
        "report_no": 1,
        "occurred_on": date(2024, 1, 3),
        "position": {"lat": 1, "lon": 2},
    }
    cases = [(915, "001"), (2400, "001"), (915, "1"), (5, "1")]
    input_tables = {
        "incidents": [make_incident(date="2024-01-03"), make_incident(latitude=None)],
        "north_reports": [
            report | {"occurred_hhmm": hhmm, "code": code} for hhmm, code in cases
        ],
        "offence_codes": [{"city": "north", "code": "001", "primary_type": "ROBBERY"}],
    }
    layout = OutputLayout(tmp_path / "output")
    result = command(
        "harmonize",
        made_up.write_data_dir(tmp_path / "data", input_tables),
        layout.root,
    )
    assert result["kept"] == {"central": 1, "west": 0, "north": 1, "south": 0}
    assert result["dropped"] == {"central": 1, "west": 0, "north": 3, "south": 0}
    assert read_lines(layout.unknown_codes) == [
        {"city": "north", "code": "1", "incidents": "2"}
    ]
    dropped_df = spark.read.parquet(layout.dropped_from_cities)
    [invalid_time_row] = dropped_df.where("reasons = 'no_real_time'").collect()
    assert json.loads(invalid_time_row.published)["occurred_hhmm"] == 2400
    valid_row = spark.read.parquet(layout.cities).where("city = 'north'").first()
    assert (valid_row.date_ts, valid_row.severity_score) == (
        datetime(2024, 1, 3, 9, 15),
        3,
    )


class TestStages:
    @pytest.fixture
    def run(self, spark, tmp_path):
        def run_and_trace_stages(failing=None, inputs="first", resume=True):
            trace = []

            def run_stage(name):
                if name == failing:
                    raise OSError("Disk lost")
                trace.append(name)
                return Report()

            stages = {name: lambda name=name: run_stage(name) for name in "abc"}
            try:
                chains.run_stages(spark, stages, str(tmp_path), inputs, resume)
            except chains.StageFailed as exc:
                trace.append(f"!{exc.stage}")
            return "".join(trace)

        return run_and_trace_stages

    def test_stops_on_failure_and_resumes_from_failed_stage(self, run):
        assert [run(failing="b"), run(), run()] == ["a!b", "bc", ""]

    def test_reruns_all_stages_when_inputs_change_or_resume_is_disabled(self, run):
        assert [run(), run(inputs="second"), run(inputs="second", resume=False)] == [
            "abc"
        ] * 3

    def test_failed_rerun_invalidates_previous_output(self, run):
        assert [run(), run(failing="b", resume=False), run()] == ["abc", "a!b", "bc"]

    def test_truncated_stage_marker_is_treated_as_incomplete(self, run, tmp_path):
        run()
        (tmp_path / "_stages/.b.json.crc").unlink()
        (tmp_path / "_stages/b.json").write_text('{"made_from": ')
        assert run() == "bc"


def test_run_downloads_resumes_from_failed_stage(command, tmp_path, monkeypatch):
    def fail_after_partial_write(df, *write_args):
        tables.write_table(df.limit(1), *write_args)
        raise OSError("Stopped")

    body = made_up.to_csv_text(
        [
            make_incident(1),
            make_incident(2, primary_type="ROBBERY"),
            make_incident("junk"),
        ]
    )
    downloads_path = made_up.write(
        tmp_path / "landed.parquet", [make_download(1, body)], schemas.DOWNLOADS
    )
    with monkeypatch.context() as patch, pytest.raises(
        chains.StageFailed, match="features"
    ):
        patch.setattr(features, "write_table", fail_after_partial_write)
        command("run-downloads", downloads_path, tmp_path)
    mtimes_before = [get_file_mtimes(tmp_path / table) for table in ("raw", "cleaned")]

    stages = command("run-downloads", downloads_path, tmp_path, "--resume")["stages"]
    assert [stage["status"] for stage in stages.values()] == [
        "skipped",
        "skipped",
        "ran",
        "ran",
    ]
    assert [
        get_file_mtimes(tmp_path / table) for table in ("raw", "cleaned")
    ] == mtimes_before
    [row] = read_lines(tmp_path / "curated/risk_summary_by_district")
    assert list(row.values()) == ["1", "2", "1.004", "0.5"]


def test_upsert_ignores_stale_versions_of_updated_and_deleted_rows(spark, tmp_path):
    store = upsert.IncidentStore(spark, str(tmp_path))
    store.begin_with(
        frame(spark, [make_incident(id, ward=0) for id in (1, 1, 2, 3, 3)])
    )
    newer_batch = [
        make_delivery(10, 1, version=5, ward=None),
        make_withdrawal(11, 2, 5),
        make_delivery(12, 4, ward=4),
    ]
    stale_batch = [
        make_delivery(13, 1, version=4, ward=9),
        make_delivery(14, 2, version=None, ward=9),
    ]
    for batch in (newer_batch, stale_batch, newer_batch):
        store.merge(frame(spark, batch, schemas.FEED))
        assert_same_rows(
            store.current().select("id", "ward", "delivery_id").collect(),
            [(1, None, 10), (3, 0, None), (3, 0, None), (4, 4, 12)],
        )


def test_cleaning_reads_snapshot_of_upserted_store(command, tmp_path):
    incidents_path = made_up.write(
        tmp_path / "start.parquet", [make_incident(1), make_incident(2)]
    )
    changes = [make_withdrawal(1, 1), make_delivery(2, 2, primary_type="ARSON")]
    feed_path = made_up.write(tmp_path / "feed.parquet", changes, schemas.FEED)
    command("upsert", incidents_path, feed_path, tmp_path)
    assert command("fold", tmp_path) == {"folded_ranges": 1}
    command("snapshot", tmp_path)
    command("clean", tmp_path / "raw", tmp_path)
    assert read_lines(tmp_path / "curated/crime_by_type") == [
        {"primary_type": "ARSON", "crime_count": "1"}
    ]


def test_refresh_skips_deliveries_before_since_date(spark, command, tmp_path):
    incidents_path = made_up.write(tmp_path / "start.parquet", [make_incident(1)])
    arrival_times = [
        datetime(2024, 1, 31),
        datetime(2024, 2, 9, 23, 59),
        datetime(2024, 2, 10),
    ]
    rows = [
        make_delivery(id, id, district=id, received_at=ts)
        for id, ts in enumerate(arrival_times, 2)
    ]
    feed_path = made_up.write(tmp_path / "feed.parquet", rows, schemas.FEED)
    assert command(
        "refresh", incidents_path, feed_path, tmp_path, "--since", "2024-02-10"
    ) == {"batches": 1}
    summary_df = refresh.IncrementalRiskSummary(spark, str(tmp_path)).read()
    assert {row.district for row in summary_df.collect()} == {1, 4}


def test_refresh_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def fail_replace(*_):
        raise OSError("Stopped")

    incidents_df = frame(
        spark, [make_incident(1), make_incident(2), make_incident(3, district=2)]
    )
    summary = refresh.IncrementalRiskSummary(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="begin_with"):
        summary.merge(frame(spark, [], schemas.FEED))
    summary.begin_with(incidents_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "replace", fail_replace)
        summary.merge(frame(spark, [make_delivery(1, 3, district=1)], schemas.FEED))
    assert_same_rows(
        summary.read().collect(), [(1, 2, 0.505, 0.0, 0), (2, 1, 0.504, 0.0, 0)]
    )

    restarted = refresh.IncrementalRiskSummary(spark, str(tmp_path))
    restarted.merge(
        frame(spark, [make_delivery(2, 9, primary_type="ROBBERY")], schemas.FEED)
    )
    assert_same_rows(restarted.read().collect(), [(1, 4, 0.758, 0.25, 2)])


def test_late_version_is_inserted_in_order_and_turns_duplicate_into_change(
    spark, tmp_path
):
    def collect_versions():
        exprs = "delivery_id", "day(valid_to)", "is_current", "changed_columns"
        return list(
            map(
                tuple,
                history.versions().orderBy("version").selectExpr(*exprs).collect(),
            )
        )

    history = VersionHistory(spark, str(tmp_path))
    first_batch = [
        make_delivery(1, 7, version=2),
        make_delivery(2, 7, version=6),
        make_withdrawal(3, 7, version=9),
    ]
    history.merge(frame(spark, first_batch, schemas.FEED))
    assert [version[:3] for version in collect_versions()] == [
        (1, 9, False),
        (3, None, True),
    ]
    late_delivery = make_delivery(4, 7, version=4, ward=8, year=None)
    history.merge(frame(spark, [late_delivery, first_batch[0]], schemas.FEED))
    changed_cols = "ward,year"
    assert collect_versions()[:3] == [
        (1, 4, False, None),
        (4, 6, False, changed_cols),
        (2, 9, False, changed_cols),
    ]

    snapshots = [
        history.as_of(datetime(2024, 1, day)).select("ward").collect()
        for day in (1, 4, 6, 9)
    ]
    assert snapshots == [[], [(8,)], [(3,)], []]
