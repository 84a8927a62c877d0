"""Table schemas and the schema validation that runs on every read."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

_WIDENS_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns. Duplicates keep their first position and last type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW = struct(
    id=LONG,
    date=TEXT,
    primary_type=TEXT,
    description=TEXT,
    location_description=TEXT,
    arrest=TEXT,
    domestic=TEXT,
    beat=INT,
    district=LONG,
    ward=INT,
    community_area=LONG,
    year=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

# Alternative types that cleaning accepts for raw columns when the source is already typed.
TYPED_RAW_COLUMNS = {
    "date": ("timestamp_ntz", "timestamp", "date"),
    "arrest": ("boolean",),
    "domestic": ("boolean",),
}

# Raw columns required by cleaning and the summaries.
ESSENTIALS = struct(
    id=LONG,
    date=TEXT,
    primary_type=TEXT,
    arrest=TEXT,
    domestic=TEXT,
    district=LONG,
    community_area=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

TYPED_RAW = struct(RAW, date=TIME, arrest=BOOLEAN, domestic=BOOLEAN)

SOURCE = struct(TYPED_RAW, case_number=TEXT, block=TEXT, updated_on=TIME)

DERIVED = struct(
    date_ts=TIME,
    crime_year=INT,
    crime_month=INT,
    crime_day=INT,
    crime_hour=INT,
    crime_dayofweek=INT,
    time_bucket=TEXT,
    arrest_flag=INT,
    domestic_flag=INT,
    severity_score=INT,
)

CLEANED = struct(RAW, DERIVED)

FEATURES = struct(
    CLEANED,
    is_weekend=INT,
    high_risk_time=INT,
    high_severity_target=INT,
    district_crime_count=LONG,
    community_crime_count=LONG,
    risk_score=DOUBLE,
)

# Columns common to all prediction tables, regardless of model.
PREDICTIONS = struct(actual_target=INT, predicted_probability=DOUBLE)

SCORE_HISTORY = struct(
    struct(model_run=TEXT, occurred_at=TIME, district=LONG, community_area=LONG),
    PREDICTIONS,
)

DOWNLOADS = struct(
    file_id=LONG, file_name=TEXT, pulled_at=TIME, http_status=INT, body=TEXT
)

FEED = struct(
    struct(delivery_id=LONG, received_at=TIME, updated_on=TIME, withdrawn=BOOLEAN), RAW
)

COMMUNITY_AREAS = struct(
    community_area=LONG,
    area_name=TEXT,
    residents=INT,
    boundary=ArrayType(struct(latitude=DOUBLE, longitude=DOUBLE)),
)

SEVERITY_SCHEMES = struct(scheme=TEXT, primary_type=TEXT, tier=INT)

DUMPS = struct(file_id=LONG, body=TEXT)

NORTH_REPORTS = struct(
    report_no=LONG,
    occurred_on=DateType(),
    occurred_hhmm=INT,
    code=TEXT,
    premises=TEXT,
    outcome=TEXT,
    precinct=LONG,
    neighbourhood=LONG,
    position=struct(lat=DOUBLE, lon=DOUBLE),
)

SOUTH_CASES = struct(
    case_id=LONG,
    occurred_ms=LONG,
    charges=ArrayType(struct(code=TEXT, arrested=BOOLEAN)),
    setting=TEXT,
    sector=LONG,
    lat_e6=INT,
    lon_e6=INT,
)

OFFENCE_CODES = struct(city=TEXT, code=TEXT, primary_type=TEXT)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a ``SchemaError`` listing any missing columns. Does not trigger a Spark job."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def conform(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    alternative_types: Mapping[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Select the schema's columns in order, raising ``SchemaError`` on a mismatch.

    Narrower numeric types are widened. Types listed in ``alternative_types`` are left unchanged.
    """
    require_columns(df, schema.names, table_name)
    actual_types = dict(df.dtypes)
    for field in schema:
        name = field.name
        expected_type = field.dataType.simpleString()
        if actual_types[name] in _WIDENS_FROM.get(expected_type, ()):
            df = df.withColumn(name, df[name].cast(expected_type))
        elif actual_types[name] not in (
            expected_type,
            *(alternative_types or {}).get(name, ()),
        ):
            raise SchemaError(
                f"{table_name} holds {name} as {actual_types[name]}, expected {expected_type}"
            )
    return df if df.columns == schema.names else df.select(*schema.names)
