"""Test streaming jobs with late data, duplicate deliveries and failures during commit."""

import itertools
import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from beatwatch import cli, datasets, schemas, session
from beatwatch.model.forest import SeverityModel
from beatwatch.model.inputs import ModelSettings
from beatwatch.sources import files
from beatwatch.streaming import bursts
from beatwatch.streaming.bursts import IncidentBursts
from beatwatch.streaming.cleaning import CleanFeed, DownloadSummaries
from beatwatch.streaming.counts import HourlyDistrictCounts, LiveHotspots
from beatwatch.streaming.replay import replay
from beatwatch.streaming.scoring import MODEL_SCORES, ModelAlerts, RiskScores
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import (
    make_delivery,
    make_download,
    create_flagged_df,
    make_incident,
    make_withdrawal,
)


@pytest.fixture(autouse=True)
def few_state_stores(configured):
    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes rows to a new inbox file, runs a job and collects its result."""
    file_numbers = itertools.count()

    def write_and_process(job, *rows):
        made_up.write(
            tmp_path / f"inbox/{next(file_numbers)}.parquet", rows, job.input_schema
        )
        job.catch_up(str(tmp_path / "inbox"))
        return job.result().collect()

    return write_and_process


def make_delivery_at(time_of_day, delivery_id, id, **overrides):
    return make_delivery(delivery_id, id, date=f"2024-01-03T{time_of_day}", **overrides)


@pytest.mark.parametrize("stop_after_marker", [False, True])
def test_writes_exactly_once_despite_failure_before_or_after_commit(
    spark, output, land, monkeypatch, stop_after_marker
):
    write_text = files.write_text

    def failing_write_text(*args):
        if stop_after_marker:
            write_text(*args)
        raise OSError("Stopped")

    land(
        CleanFeed(spark, output),
        make_delivery(1, 1),
        make_delivery(1, 1),
        make_delivery(2, 2, latitude=None),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", failing_write_text)
        land(
            CleanFeed(spark, output),
            make_delivery(1, 1),
            make_delivery(3, 1),
            make_withdrawal(4, 1),
        )

    job = CleanFeed(spark, output)
    cleaned = land(
        job,
        make_delivery(3, 1),
        make_delivery(2, 2, latitude=None),
        make_delivery(5, 5),
    )
    assert sorted(row.delivery_id for row in cleaned) == [1, 3, 5]
    quarantined = job.quarantine.read().select("delivery_id", "reasons").collect()
    assert_same_rows(quarantined, [(2, "latitude_missing")])


def test_late_delivery_updates_its_event_time_hour(spark, output, land):
    job = HourlyDistrictCounts(spark, output)
    previous_day_fields = {"date": "2024-01-02T13:00:00.000", "district": None}
    land(job, make_delivery(1, 1, **previous_day_fields), make_delivery(2, 2))
    counts = land(
        job,
        make_delivery(1, 1, **previous_day_fields),
        make_delivery(3, 3, **previous_day_fields, primary_type="ROBBERY"),
        make_delivery(4, 4, date="2024-01-02T12:59:59.999", district=None),
    )
    assert_same_rows(
        ((str(row.hour_start), *row[1:]) for row in counts),
        [
            ("2024-01-02 12:00:00", None, 1, 0, 1),
            ("2024-01-02 13:00:00", None, 2, 1, 0),
            ("2024-01-03 12:00:00", 1, 1, 0, 0),
        ],
    )


def test_hotspots_retract_moved_and_withdrawn_incidents(spark, output, land):
    job = LiveHotspots(spark, output)
    land(
        job,
        make_delivery(1, 1, community_area=8),
        make_delivery(2, 2, latitude=1e30),
        make_delivery(3, 3),
    )
    hotspots = land(
        job,
        make_delivery(4, 1, version=2, primary_type="ROBBERY", latitude=11.5),
        make_withdrawal(5, 2, version=2),
        make_delivery(6, 3, version=None, community_area=9),
    )
    assert_same_rows(hotspots, [(7, 2, 2.0, 11.0, -20.25)])


def test_late_delivery_merges_two_bursts(spark, output, land):
    def format_bursts(rows):
        return sorted(
            (str(row[1].time()), str(row[2].time()), *row[3:]) for row in rows
        )

    job = IncidentBursts(spark, output)
    separate_bursts = land(
        job,
        make_delivery_at("08:00:00.000", 1, 1),
        make_delivery_at("10:00:00.000", 2, 1),
        make_delivery_at("11:00:00.001", 3, 3),
    )
    assert len(separate_bursts) == 3
    merged_bursts = land(
        job,
        make_delivery_at("09:00:00.000", 4, 4),
        make_delivery_at("09:30:00.000", 5, 5, beat=None),
    )
    assert format_bursts(merged_bursts) == [
        ("08:00:00", "10:00:00", 3, 2),
        ("11:00:00.001000", "11:00:00.001000", 1, 1),
    ]
    assert format_bursts(
        land(
            job,
            make_delivery_at("07:00:00.000", 6, 3),
            make_delivery_at("10:30:00.000", 7, 4),
        )
    ) == [("07:00:00", "11:00:00.001000", 6, 3)]


def test_invalid_downloads_are_quarantined_without_stopping_stream(spark, output, land):
    job = DownloadSummaries(spark, output)
    body = made_up.to_csv_text(
        [make_incident(arrest="true"), make_incident(id="x"), make_incident(date="")]
    )
    land(job, make_download(1, body), make_download(2, "<html>"))
    assert_same_rows(land(job, make_download(3, body)), [("THEFT", "Afternoon", 2, 2)])
    assert [row.file_id for row in job.refused.read().collect()] == [2]
    assert sorted(row.file_id for row in job.bad.read().collect()) == [1, 3]


def test_risk_scores_keep_initial_frequencies_after_restart(spark, output, land):
    land(
        RiskScores(spark, output, create_flagged_df(spark, [make_incident()] * 3)),
        make_delivery(1, 1),
    )
    restarted_job = RiskScores(
        spark, output, create_flagged_df(spark, [make_incident()] * 50)
    )
    scores = land(restarted_job, make_delivery(2, 2, district=99))
    assert_same_rows(scores, [(1, 1, 3, 3, 0.506), (2, 2, 0, 3, 0.503)])


def test_streaming_alerts_match_batch_scores(spark, hostile_data, tmp_path, output):
    training_df = create_flagged_df(spark, made_up.generate_learnable_incidents(800))
    model = SeverityModel.fit(
        training_df, ModelSettings(trees=5, max_depth=4, threshold=0.45)
    )
    model.save(spark, str(tmp_path / "model"))

    job = ModelAlerts(spark, output, str(tmp_path / "model"))
    feed_df = datasets.table(spark, hostile_data, "incident_feed")
    streamed_rows = replay(feed_df, str(tmp_path / "inbox"), job).collect()
    batch_scores_df = model.score(datasets.load_deliveries(spark, hostile_data))
    expected_df = batch_scores_df.withColumn(
        "is_alert", batch_scores_df.predicted_target == 1
    )
    assert_same_rows(streamed_rows, expected_df.select(*MODEL_SCORES.names).collect())

    alerts = [row for row in streamed_rows if row.is_alert]
    assert 0 < len(alerts) < len(streamed_rows) and len(job.scores.batches()) == 3
    assert_same_rows(job.alerts.read().collect(), alerts)


def test_scheduled_run_processes_only_new_files(spark, tmp_path, output, capsys):
    for batch_id in range(2):
        made_up.write(
            tmp_path / f"inbox/{batch_id}.parquet",
            [make_delivery(batch_id, 1)],
            schemas.FEED,
        )
        assert cli.main(["stream-clean", str(tmp_path / "inbox"), output]) == 0
        assert json.loads(capsys.readouterr().out) == {
            "rows_per_batch": {str(batch_id): 1}
        }


def test_single_day_feed_is_replayed_in_multiple_batches(spark, tmp_path, output):
    rows = [
        make_delivery(hour, 1, received_at=datetime(2024, 3, 10, hour, 30))
        for hour in range(4)
    ]
    job = CleanFeed(spark, output)
    feed_df = made_up.frame(spark, rows, schemas.FEED)
    assert replay(feed_df, str(tmp_path / "inbox"), job).count() == 4
    assert len(job.cleaned.batches()) == 3


def test_replay_scales_state_store_partitions_to_input_size(
    spark, tmp_path, output, configured
):
    cores = session.cores(spark)
    feed_df = made_up.frame(
        spark, [make_delivery(i % 5, 1) for i in range(10)], schemas.FEED
    )
    with configured({"spark.sql.shuffle.partitions": str(5 * cores)}):
        job = CleanFeed(spark, output)
        inbox = str(tmp_path / "inbox")
        assert replay(feed_df, inbox, job).count() == 5
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(5 * cores)

        feed_df.write.mode("append").parquet(inbox)
        job.catch_up(inbox)
    assert job.result().count() == 5
    assert len(list(tmp_path.glob("output/progress/state/0/[0-9]*"))) == cores


def test_bursts_merge_across_stored_periods_and_survive_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(bursts, "FOLD_AFTER", 2)
    job = IncidentBursts(spark, output, period_slots=2)
    for batch_id, hours in enumerate([[1, 2, 3, 4, 9], [6, 7, 20], [], [5, 8]]):
        rows = [
            make_delivery_at(f"{hour:02}:00:00.000", hour, hour % 3) for hour in hours
        ]
        job.store(job.prepare(made_up.frame(spark, rows, schemas.FEED)), batch_id)
    actual = ((row[1].hour, row[2].hour, *row[3:]) for row in job.result().collect())
    assert_same_rows(actual, [(1, 9, 9, 3), (20, 20, 1, 1)])


@pytest.mark.parametrize("history", [2_200, 22_000])
def test_late_report_shuffles_constant_row_count_regardless_of_history_size(
    spark, output, monkeypatch, history
):
    """Stored rows reach a shuffle only through the two lookup joins, which broadcast the batch."""
    join_lookup, lookup_stats = bursts.join_lookup, []

    def spy_join_lookup(stored_df, *args, **kwargs):
        joined_df = join_lookup(stored_df, *args, **kwargs)
        lookup_stats.append((len(stored_df.inputFiles()), joined_df.count()))
        return joined_df

    job = IncidentBursts(spark, output)
    day_expr = "TIMESTAMP_NTZ'2023-02-01' + make_dt_interval(int(id div 20))"
    reports_df = spark.range(history).selectExpr(
        "id", "int(id % 20) AS beat", f"{day_expr} AS date_ts"
    )
    job.store(reports_df, 0)
    monkeypatch.setattr(bursts, "join_lookup", spy_join_lookup)
    job.store(reports_df.filter("id = 0"), 1)
    assert lookup_stats == [(1, 1), (2, 2)]
    assert job.result().filter("delivery_count = 2").count() == 1
