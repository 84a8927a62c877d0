"""Test harmonizing synthetic city extracts into a common schema."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from beatwatch import catalog, schemas
from beatwatch.reports.cities import CityExtract, compare_cities
from tests.compare import assert_same_rows
from tests.made_up import frame, make_incident

_COLUMN_MAPPING = {
    "date": "when",
    "primary_type": "what",
    "arrest": "solved?",
    "district": "precinct",
    "latitude": "lat",
    "longitude": "lon",
}
_CITY_EXTRACT_SCHEMA = schemas.struct(
    **dict.fromkeys(_COLUMN_MAPPING.values(), schemas.TEXT)
)


def make_city_extract(spark, *rows):
    source_df = frame(
        spark,
        (dict(zip(_CITY_EXTRACT_SCHEMA.names, row)) for row in rows),
        _CITY_EXTRACT_SCHEMA,
    )
    date_format = "dd.MM.yyyy HH:mm"
    return CityExtract(
        "Eastby",
        source_df,
        _COLUMN_MAPPING,
        date_format,
        ("Y",),
        {"Mugging": "ROBBERY"},
    )


def test_to_raw_maps_source_schema_and_nulls_invalid_values(spark, as_if_huge):
    extract = make_city_extract(
        spark,
        ("10.03.2024 02:30", "Mugging", "Y", "04", "1.5", "-2"),
        ("30.02.2024 10:00", "Graffiti", "true", "north", "?", None),
    )
    raw_df = extract.to_raw()
    assert raw_df.columns == ["city", *schemas.RAW.names]
    assert_same_rows(
        raw_df.select(*_COLUMN_MAPPING).collect(),
        [
            (datetime(2024, 3, 10, 2, 30), "ROBBERY", True, 4, 1.5, -2.0),
            (None, "Graffiti", False, None, None, None),
        ],
    )


def test_risk_scores_use_per_city_frequencies(spark):
    raw_df = frame(
        spark, [make_incident(1), make_incident(2, date="2024-01-06T12:00:00.000")]
    )
    night_incident = make_incident(
        date=datetime(2024, 1, 3, 22), arrest=True, domestic=None
    )
    typed_df = frame(spark, [night_incident], schemas.TYPED_RAW)
    comparison_df = compare_cities(
        [
            CityExtract("Westby", raw_df),
            CityExtract("Northby", typed_df),
            make_city_extract(spark, ("unknown", "Mugging", "Y", "1", "1", "1")),
        ]
    )
    columns = ["city", "crime_count", "last_day", "incidents_per_day", "arrest_rate"]
    rows = comparison_df.select(*columns, "avg_base_risk", "avg_risk_score").collect()
    assert list(map(tuple, rows)) == [
        ("Westby", 2, date(2024, 1, 6), 0.5, 0.0, 0.5, 0.504),
        ("Northby", 1, date(2024, 1, 3), 1.0, 1.0, 1.5, 1.502),
        ("Eastby", 0, None, None, None, None, None),
    ]


def test_comparison_counts_and_area_coverage_match_harmonized_table(spark, tiny_data):
    grouped_by_city = catalog.QUERIES["harmonize_city_extracts"](
        spark, tiny_data
    ).groupBy("city")
    expected_df = grouped_by_city.agg(
        count("*"), F.round(count("community_area") / count("*"), 3)
    )
    comparison_df = catalog.QUERIES["multi_city_comparison"](spark, tiny_data)
    actual = comparison_df.select("city", "crime_count", "area_coverage").collect()
    assert_same_rows(actual, expected_df.collect())
    assert [row.city for row in actual if row.area_coverage == 0] == ["south"]


def test_missing_coordinate_column_raises_schema_error(spark):
    with pytest.raises(
        schemas.SchemaError, match="Westby lacks required columns: latitude"
    ):
        CityExtract("Westby", frame(spark, [make_incident()]).drop("latitude")).to_raw()
