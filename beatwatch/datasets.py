"""Loaders for the standard tables used by the named queries.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from beatwatch import schemas
from beatwatch.model.inputs import FEATURES, TARGET
from beatwatch.operators.cleaning import clean
from beatwatch.operators.deliveries import get_valid_deliveries
from beatwatch.operators.features import build_features, with_flags
from beatwatch.reports.cities import CityExtract
from beatwatch.sources import dumps, neighbours
from beatwatch.sources.tables import read_parquet

TABLES = {
    "incidents": schemas.RAW,
    "source_records": schemas.SOURCE,
    "raw_files": schemas.DOWNLOADS,
    "incident_feed": schemas.FEED,
    "score_history": schemas.SCORE_HISTORY,
    "community_areas": schemas.COMMUNITY_AREAS,
    "severity_schemes": schemas.SEVERITY_SCHEMES,
    "west_dumps": schemas.DUMPS,
    "north_reports": schemas.NORTH_REPORTS,
    "south_cases": schemas.SOUTH_CASES,
    "offence_codes": schemas.OFFENCE_CODES,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, get_table_path(data_dir, name), TABLES[name])


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(table(spark, data_dir, "incidents"))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned incidents with flag columns, the input to most reports."""
    return with_flags(cleaned(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents with risk scores. Computing the scores requires a second scan."""
    return build_features(cleaned(spark, data_dir))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated feed deliveries with the model's features and target."""
    return get_valid_deliveries(
        table(spark, data_dir, "incident_feed"), ["id", *FEATURES, TARGET]
    )


def cities(spark: SparkSession, data_dir: str) -> list[CityExtract]:
    """Load the extracts for the central city and its three neighbours."""
    central_df, west_df, north_df, south_df, codes_df = (
        table(spark, data_dir, name)
        for name in (
            "incidents",
            "west_dumps",
            "north_reports",
            "south_cases",
            "offence_codes",
        )
    )
    valid_west_df = dumps.good_records(dumps.parse_dumps(dumps.from_table(west_df)))
    return [
        CityExtract("central", central_df, lenient_dates=True),
        CityExtract(
            "west",
            valid_west_df.select("file_id", *schemas.RAW.names),
            lenient_dates=True,
        ),
        CityExtract("north", neighbours.north_incidents(north_df, codes_df)),
        CityExtract("south", neighbours.south_incidents(south_df, codes_df)),
    ]
