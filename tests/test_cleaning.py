"""Test cleaning, features and summaries on inputs small enough to verify by hand."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from beatwatch import datasets, schemas
from beatwatch.operators.cleaning import clean, get_rejected_rows
from beatwatch.operators.features import build_features, with_flags
from beatwatch.operators.totals import measures, with_risk_points
from beatwatch.reports import summaries
from beatwatch.rules import RiskRules
from tests import made_up
from tests.made_up import INFINITY, NAN, create_flagged_df, frame, make_incident


def values(df, *columns):
    rows = [tuple(row) for row in df.orderBy("id").select(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_incidents_at_hours(hours):
    return [
        make_incident(id, date=f"2024-01-03T{hour:02}:59:59.999")
        for id, hour in enumerate(hours)
    ]


def test_cleaned_and_feature_outputs_match_declared_schemas(spark):
    cleaned_df = clean(frame(spark, [make_incident()]))
    for df, schema in [
        (cleaned_df, schemas.CLEANED),
        (build_features(cleaned_df), schemas.FEATURES),
    ]:
        assert df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]


def test_clean_derives_date_parts_from_timestamp(spark):
    df = clean(frame(spark, [make_incident(date="2024-02-29T21:15:07.250", year=1999)]))
    date_parts = values(
        df, "date_ts", "crime_year", "crime_month", "crime_day", "crime_hour"
    )
    assert date_parts == [(datetime(2024, 2, 29, 21, 15, 7, 250000), 2024, 2, 29, 21)]


def test_time_buckets_and_high_risk_hours(spark):
    df = create_flagged_df(spark, make_incidents_at_hours(range(24)))
    buckets = ["Late Night", "Morning", "Afternoon", "Evening"]
    assert values(df, "time_bucket") == [name for name in buckets for _ in range(6)]
    assert values(df, "high_risk_time") == [1] * 5 + [0] * 15 + [1] * 4


def test_weekend_is_friday_and_saturday_regardless_of_weekday_numbering(spark):
    monday_to_sunday = [
        make_incident(day, date=f"2024-01-0{day}T12:00:00.000") for day in range(1, 8)
    ]
    sunday_first_df = clean(frame(spark, monday_to_sunday), sunday_first=True)
    assert values(sunday_first_df, "crime_dayofweek") == [2, 3, 4, 5, 6, 7, 1]
    assert values(with_flags(sunday_first_df), "crime_dayofweek") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert values(with_flags(sunday_first_df), "is_weekend") == [0, 0, 0, 0, 1, 1, 0]


def test_flags_accept_only_two_spellings_of_true(spark):
    flags = ["true", "True", "TRUE", " true", "1", "Y", "false", "junk", "", None]
    rows = [
        make_incident(id, arrest=flag, domestic=flag) for id, flag in enumerate(flags)
    ]
    df = create_flagged_df(spark, rows)
    assert values(df, "arrest_flag") == values(df, "domestic_flag") == [1, 1] + [0] * 8


def test_severity_matches_names_exactly(spark):
    tiers = {
        "HOMICIDE": 3,
        "CRIMINAL SEXUAL ASSAULT": 3,
        "ROBBERY": 3,
        "AGGRAVATED ASSAULT": 2,
        "BURGLARY": 2,
        "MOTOR VEHICLE THEFT": 2,
        "ASSAULT": 1,
        "homicide": 1,
        "ROBBERY ": 1,
        "": 1,
    }
    df = create_flagged_df(
        spark, [make_incident(id, primary_type=name) for id, name in enumerate(tiers)]
    )
    assert values(df, "severity_score") == list(tiers.values())
    assert values(df, "high_severity_target") == [1] * 6 + [0] * 4


def test_every_row_is_either_cleaned_or_rejected_with_all_its_reasons(spark):
    raw_df = frame(
        spark,
        [
            make_incident(1, district=None, community_area=None, latitude=0.0),
            make_incident(2, date=None, primary_type=None),
            make_incident(
                3, date="2024-02-30T10:00:00.000", latitude=NAN, longitude=INFINITY
            ),
            make_incident(4, date="2024-03-09"),
        ],
    )
    assert values(clean(raw_df), "id") == [1]
    assert values(clean(raw_df, lenient_dates=True), "id") == [1, 4]
    assert values(get_rejected_rows(raw_df), "id", "reasons") == [
        (2, "date_missing,type_missing"),
        (3, "date_unreadable,latitude_missing,longitude_missing"),
        (4, "date_unreadable"),
    ]


def test_typed_and_string_inputs_produce_same_derived_columns(spark):
    rows = [
        make_incident(1, arrest="true"),
        make_incident(2, domestic=None),
        make_incident(3, date=None),
    ]
    typed_df = frame(spark, map(made_up.typed, rows), schemas.TYPED_RAW)
    columns = ["id", *schemas.DERIVED.names]
    assert values(clean(typed_df), *columns) == values(
        clean(frame(spark, rows)), *columns
    )


def test_missing_date_column_raises_schema_error(spark):
    with pytest.raises(schemas.SchemaError, match="lacks required columns: date"):
        clean(frame(spark, [make_incident()]).drop("date"))


def test_frequency_counts_include_duplicates_and_are_zero_for_null_keys(
    spark, either_scale
):
    rows = [make_incident(1)] * 2 + [
        make_incident(
            2,
            primary_type="ROBBERY",
            date="2024-01-03T23:00:00.000",
            community_area=None,
        ),
        make_incident(3, district=None),
        make_incident(4, district=None, community_area=None),
        make_incident(5, date="dropped, so not counted"),
    ]
    scored_df = build_features(clean(frame(spark, rows)))
    assert values(
        scored_df, "district_crime_count", "community_crime_count", "risk_score"
    ) == [
        (3, 3, 0.506),
        (3, 3, 0.506),
        (3, 0, 2.503),
        (0, 3, 0.503),
        (0, 0, 0.5),
    ]


def test_features_apply_custom_risk_rules(spark):
    rules = RiskRules.from_dict(
        {
            "severity_tiers": {"2": ["THEFT"]},
            "time_buckets": {"7": "Day", "19": "Night"},
            "weekend_days": [3],
            "high_risk_hours": [12],
            "night_points": 250,
        }
    )
    scored_df = build_features(
        clean(frame(spark, make_incidents_at_hours([3, 12])), rules), rules
    )
    assert values(scored_df, "time_bucket", "is_weekend", "risk_score") == [
        ("Night", 1, 1.004),
        ("Day", 1, 1.254),
    ]


def test_summaries_keep_null_district_but_hotspots_exclude_null_area(spark):
    df = create_flagged_df(
        spark,
        [make_incident(1), *[make_incident(2, district=None, community_area=None)] * 2],
    )
    assert [row.district for row in summaries.CRIME_BY_DISTRICT.of(df).collect()] == [
        None,
        1,
    ]
    assert [row.district for row in summaries.DASHBOARD_DISTRICTS.of(df).collect()] == [
        1,
        None,
    ]
    hotspots = summaries.CRIME_HOTSPOTS.of(df).collect()
    assert list(map(tuple, hotspots)) == [(7, 1, 1, 10.5, -20.25)]


def test_avg_severity_rounds_half_up(spark):
    df = create_flagged_df(
        spark, [make_incident(primary_type="BURGLARY")] + [make_incident()] * 199
    )
    assert summaries.CRIME_BY_DISTRICT.of(df).first().avg_severity == 1.01


@pytest.mark.parametrize(
    "group",
    [summaries.CURATED, summaries.RISK, summaries.DASHBOARD],
    ids=lambda g: g[0].name,
)
def test_summaries_from_features_match_summaries_from_incidents_and_are_sorted(
    spark, hostile_data, group
):
    summary_dfs = summaries.summarise_all(datasets.features(spark, hostile_data), group)
    for summary in group:
        rows = summary.of(datasets.incidents(spark, hostile_data)).collect()
        assert summary_dfs[summary.name].collect() == rows
        if summary.largest_first:
            sort_keys = [-row[summary.largest_first] for row in rows]
        else:
            sort_keys = [
                (row[summary.key] is None, row[summary.key] or 0) for row in rows
            ]
        assert sort_keys == sorted(sort_keys)


def test_risk_totals_do_not_overflow_at_a_trillion_incidents(spark):
    incident_count = 10**12
    totals_df = spark.range(1).selectExpr(
        "1L AS district",
        "2L AS community_area",
        *(
            f"{incident_count}L AS {name}"
            for name in ("crime_count", "severity_total", "night_count")
        ),
    )
    mean = with_risk_points(totals_df).select(*measures("avg_risk_score")).first()[0]
    assert mean == 1.5 + 2 * incident_count / 1000


def test_time_bucket_counts_equal_sum_of_hourly_counts(spark, tiny_data):
    cleaned_df = datasets.cleaned(spark, tiny_data)
    expected_counts = Counter()
    for hour, count in summaries.CRIME_BY_HOUR.of(cleaned_df).collect():
        expected_counts[hour // 6] += count
    buckets_df = summaries.CRIME_BY_TIME_BUCKET.of(cleaned_df)
    assert sorted(row.crime_count for row in buckets_df.collect()) == sorted(
        expected_counts.values()
    )
    assert buckets_df.agg(F.sum("crime_count")).first()[0] == cleaned_df.count()
