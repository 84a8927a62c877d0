"""Synthetic test rows and tables, including deliberately malformed records."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatwatch import datasets, schemas
from beatwatch.operators.cleaning import clean
from beatwatch.operators.features import with_flags

NAN, INFINITY = math.nan, math.inf

HEADER = ",".join(schemas.RAW.names)

EDGE_CASE_TEXTS = [
    " padded ",
    "comma, inside",
    'say "when"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "tab\tand\u00a0space",
    "café",
    "cafe\u0301",
    "\U0001f6a8 siren",
    "# no comment",
    "null",
    "long " * 2000,
]

INVALID_DATES = [
    None,
    "",
    "soon",
    "2024-02-30T10:00:00.000",
    "2024-03-09T24:00:00.000",
    " 2024-03-09T21:15:00.000",
    "2024-03-09T21:15:00.000Z",
    "2024-03-09T21:15:00.00Z",
    "2024-03-09T21:15:00.000\n",
    "03/09/2024 09:15:00 PM",
]
LENIENT_DATES = ["2024-03-09", "2024-03-09 21:15:00", "2024-03-09T21:15:00.5"]

# The daylight saving transition skips 02:30 on this date in much of North America.
DAYLIGHT_SAVING_GAP = "2024-03-10T02:30:00.000"

_OFFENCES = ["THEFT"] * 6 + [
    "BATTERY",
    "ROBBERY",
    "BURGLARY",
    "HOMICIDE",
    "robbery",
    "THEFT ",
    "",
]
_FLAGS = ["true", "false", "false", "True", "TRUE", "Y", " true", "", None]


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds")


def make_incident(id: int = 1, **overrides) -> dict:
    """Build a raw incident row, defaulting to a valid theft record at noon on a Wednesday."""
    return {
        "id": id,
        "date": "2024-01-03T12:00:00.000",
        "primary_type": "THEFT",
        "description": "BICYCLE",
        "location_description": "STREET",
        "arrest": "false",
        "domestic": "false",
        "beat": 11,
        "district": 1,
        "ward": 3,
        "community_area": 7,
        "year": 2024,
        "latitude": 10.5,
        "longitude": -20.25,
    } | overrides


def make_delivery(
    delivery_id: int, id: int, version: int | None = 1, **overrides
) -> dict:
    """Build an incident feed row. ``version`` is the day in January used for ``updated_on``."""
    return {
        "delivery_id": delivery_id,
        "received_at": datetime(2024, 1, 3, 13),
        "updated_on": None if version is None else datetime(2024, 1, version),
        "withdrawn": False,
    } | make_incident(id, **overrides)


def make_withdrawal(delivery_id: int, id: int, version: int | None = 1) -> dict:
    null_fields = dict.fromkeys(schemas.RAW.names[1:])
    return make_delivery(delivery_id, id, version, withdrawn=True, **null_fields)


def make_download(
    file_id: int, body: str | None, http_status: int | None = 200
) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"pull-{file_id}.csv",
        "pulled_at": datetime(2024, 1, 1) + timedelta(days=file_id),
        "http_status": http_status,
        "body": body,
    }


def to_csv_text(rows: Iterable[Mapping], columns=schemas.RAW.names, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema=schemas.RAW
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_flagged_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return with_flags(clean(frame(spark, rows)))


def write(path: Path, rows: Iterable[Mapping], schema=schemas.RAW) -> str:
    """Write a Parquet file with small row groups so a scan can be split across partitions."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path, row_group_size=100)
    return str(path)


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name, schema in datasets.TABLES.items():
        write(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def generate_learnable_incidents(count: int, seed: int = 1) -> list[dict]:
    """Generate two years of incidents where district 1 and, weakly, late hours predict robbery."""
    rng = random.Random(seed)
    rows = []
    for id in range(count):
        timestamp = datetime(2023, 1, 1) + timedelta(
            minutes=rng.randrange(731 * 24 * 60)
        )
        district = rng.choice([1, 2, 3, 4, None])
        robbery_probability = (
            0.04 + 0.5 * (district == 1) + 0.1 * (timestamp.hour >= 20)
        )
        offence = "ROBBERY" if rng.random() < robbery_probability else "THEFT"
        area = rng.choice([5, 6, 7, None])
        rows.append(
            make_incident(
                id,
                date=format_timestamp(timestamp),
                primary_type=offence,
                district=district,
                community_area=area,
            )
        )
    return rows


def typed(row: Mapping) -> dict:
    """Convert a raw row's date and flags to the types used by the publisher's source table."""
    is_valid_date = row["date"] not in INVALID_DATES
    flags = {
        name: {"true": True, "false": False}.get(row[name])
        for name in ("arrest", "domestic")
    }
    return {
        **row,
        **flags,
        "date": datetime.fromisoformat(row["date"]) if is_valid_date else None,
    }


def generate_dirty_skewed_tables() -> dict[str, list[dict]]:
    """Generate all tables with dirty data and skew (about a third of the rows on one hot key)."""
    rng = random.Random(7)
    incidents = [_generate_dirty_incident(rng, rng.randrange(560)) for _ in range(600)]
    hot_key_row = make_incident(
        -5, primary_type="ROBBERY", date="2024-03-09T23:59:59.999"
    )
    incidents += [hot_key_row | {"latitude": 0.0005, "longitude": -0.0005}] * 300
    rng.shuffle(incidents)
    source_records = [typed(_generate_dirty_incident(rng, id)) for id in range(300)]
    for row in source_records[::3]:
        row["date"] = datetime(2024, 3, 10, 2, 30, 0, 999999)
    return {
        "incidents": incidents,
        "source_records": source_records,
        "raw_files": _generate_downloads(rng),
        "incident_feed": _generate_feed(rng),
        "score_history": _generate_scores(rng),
        "community_areas": _generate_areas(),
        "severity_schemes": [
            {"scheme": scheme, "primary_type": offence, "tier": tier}
            for scheme, offence, tier in [
                ("harsh", "THEFT", 2),
                ("harsh", "THEFT", 3),
                ("harsh", "THEFT", 3),
                ("harsh", "", 2),
                ("harsh", "BATTERY", 4),
                ("mild", "ROBBERY", 1),
                ("mild", None, 3),
                ("mild", "UNHEARD OF", 2),
                ("", "HOMICIDE", None),
            ]
        ],
        "west_dumps": _generate_dumps(rng),
        "north_reports": _generate_north_reports(rng),
        "south_cases": _generate_south_cases(rng),
        "offence_codes": [
            {"city": city, "code": code, "primary_type": offence}
            for city, code, offence in [
                *[("north", "001", "THEFT")] * 2,
                ("north", "002", "robbery"),
                ("north", "002", "ROBBERY"),
                ("north", "003", None),
                ("north", None, "ARSON"),
                ("south", "001", "BURGLARY"),
                ("south", "001", None),
                ("South", "002", "THEFT"),
            ]
        ],
    }


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _generate_dirty_incident(rng: random.Random, id: int) -> dict:
    def sample_value(typical, *edge_cases):
        return typical if rng.random() < 0.88 else rng.choice(edge_cases)

    start = rng.choice(
        [datetime(2023, 12, 20), datetime(2024, 3, 1), datetime(2025, 1, 25)]
    )
    timestamp = start + timedelta(minutes=30 * rng.randrange(48 * 16))
    return make_incident(
        sample_value(id, 2**62 + id, -id - 10),
        date=sample_value(
            format_timestamp(timestamp),
            DAYLIGHT_SAVING_GAP,
            *INVALID_DATES,
            *LENIENT_DATES,
        ),
        primary_type=sample_value(
            rng.choice(_OFFENCES), None, "café", "cafe\u0301", 'A "B", C'
        ),
        description=sample_value("BICYCLE", None, "", *EDGE_CASE_TEXTS),
        location_description=sample_value("STREET", None, "", *EDGE_CASE_TEXTS),
        arrest=rng.choice(_FLAGS),
        domestic=rng.choice(_FLAGS),
        beat=sample_value(rng.randrange(2), None, -1),
        district=sample_value(rng.randrange(1, 9), None, None, 0, -3, 2**40),
        community_area=sample_value(rng.randrange(1, 12), None, None, 0, 2**53 + 1),
        year=sample_value(timestamp.year, None, 2022, 2023, 3000),
        latitude=sample_value(
            _random_coordinate_near_zero(rng),
            None,
            NAN,
            INFINITY,
            0.0,
            -0.0,
            90.0,
            91.5,
        ),
        longitude=sample_value(
            _random_coordinate_near_zero(rng), None, NAN, -INFINITY, 0.0, -180.0, 400.0
        ),
    )


def _random_coordinate_near_zero(rng: random.Random) -> float:
    """Sample a coordinate on either side of zero to distinguish flooring from truncation."""
    return round(rng.gauss(0, 0.003), 4) + 0.0000137


def _generate_downloads(rng: random.Random) -> list[dict]:
    def generate_records(count: int) -> list[dict]:
        return [_generate_dirty_incident(rng, rng.randrange(500)) for _ in range(count)]

    valid_line = to_csv_text([make_incident()]).splitlines()[1]
    malformed_lines = [
        valid_line + ",",
        valid_line.rpartition(",")[0],
        valid_line.replace("1,", ",", 1),
        valid_line.replace("1,", "9223372036854775808,", 1),
        valid_line.replace(",11,", ",2147483648,"),
        valid_line.replace(",11,", ",+11,"),
        valid_line.replace("10.5", "1e1"),
        valid_line.replace("BICYCLE", 'BI"CYCLE'),
        valid_line.replace("BICYCLE", '"BI"CYCLE'),
        " ",
    ]
    bodies = [
        to_csv_text(generate_records(150)),
        to_csv_text(generate_records(40), quoting=csv.QUOTE_ALL, lineterminator="\n"),
        "\ufeff"
        + to_csv_text(
            generate_records(40), ["extra", *reversed(schemas.RAW.names), "extra"]
        ),
        "\n\n".join(
            [HEADER, *malformed_lines, valid_line.replace(",11,", ",0011,"), valid_line]
        ),
        f'{HEADER}\n{valid_line}\n2,"never closed\n{valid_line}\n',
        HEADER,
        to_csv_text(generate_records(3), schemas.RAW.names[2:]),
        to_csv_text(generate_records(3), ["id", *schemas.RAW.names]),
        to_csv_text(generate_records(3)).replace("ward", "Ward"),
        "<html>Try again later</html>",
        "\ufeff\r\n",
        "",
        None,
    ]
    files = [
        make_download(file_id, body)
        for file_id, body in enumerate(bodies + bodies[1:2])
    ]
    return files + [
        make_download(50, bodies[1], 503),
        make_download(51, bodies[1], None),
    ]


def _generate_dumps(rng: random.Random) -> list[dict]:
    numeric_cases = [
        "7.0",
        "007",
        "-7.00",
        "7.",
        "7.5",
        " 7",
        "n/a",
        "nan",
        "1e-05",
        "5.07E+09",
        "1e999",
    ]
    numeric_cases += [2**31, f"{2**63 - 1}.0", "٧"]
    rows = [
        make_incident(**{name: value})
        for name in ("id", "beat", "latitude")
        for value in numeric_cases
    ]
    return [
        *_generate_downloads(rng),
        make_download(99, to_csv_text(rows, ["", *schemas.RAW.names])),
    ]


def _generate_north_reports(rng: random.Random) -> list[dict]:
    choices = {
        "report_no": range(100),
        "occurred_on": [date(2024, 3, 10)] * 5 + [date.min, date.max, None],
        "occurred_hhmm": [0, 5, 230, 230, 915, 2359, 2400, 1275, -1, 2**31 - 1, None],
        "code": ["001", "002"] * 4 + ["003", "1", " 001", None],
        "premises": ["PARK", None],
        "outcome": ["ARREST", "NO ARREST", "arrest", None],
        "precinct": [1, None],
        "neighbourhood": [7, None],
        "position": [{"lat": 1.5, "lon": -2.0}] * 8
        + [{"lat": NAN, "lon": 0.0}, {}, None],
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(200)
    ]


def _generate_south_cases(rng: random.Random) -> list[dict]:
    charges = [{"code": "001", "arrested": flag} for flag in (True, False, None)]
    choices = {
        "occurred_ms": [
            0,
            -1,
            1_710_048_600_123,
            253_402_311_599_999,
            253_402_311_600_000,
        ]
        + [-62_135_586_000_000, -62_135_586_000_001, 2**63 - 1, None],
        "charges": [charges, charges[:1] * 2, [{"code": "002"}, None, {}], [], None],
        "setting": ["PARK", None],
        "sector": [1, None],
        "lat_e6": [33_123_457, -1, 0, None],
        "lon_e6": [-(2**31), 7],
    }
    return [
        {"case_id": id} | {name: rng.choice(values) for name, values in choices.items()}
        for id in range(150)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = []
    for delivery_id in range(300):
        id = rng.choice([-5, *(rng.randrange(450, 650) for _ in range(4))])
        version = rng.choice([None, 1, 2, 2, 3])
        if rng.random() < 0.1:
            row = make_withdrawal(delivery_id, id, version)
        else:
            payload = _generate_dirty_incident(rng, id) | {"id": id}
            withdrawn = rng.choice([False, None])
            row = make_delivery(
                delivery_id, version=version, withdrawn=withdrawn, **payload
            )
        rows.append(
            row
            | {"received_at": datetime(2024, 2, 20) + timedelta(hours=3 * delivery_id)}
        )
    hot_key_row = make_delivery(
        1000, 77, district=99, received_at=datetime(2024, 3, 10, 2, 30)
    )
    rows += rng.sample(rows, 20) + [hot_key_row] * 160
    rng.shuffle(rows)
    return rows


def _generate_scores(rng: random.Random) -> list[dict]:
    def make_score(
        model_run: str, label: int | None, probability: float | None
    ) -> dict:
        return {
            "model_run": model_run,
            "occurred_at": rng.choice([None, datetime(2024, 3, 10, 2, 30)]),
            "district": rng.choice([1, 2, 3, None]),
            "community_area": 7,
            "actual_target": label,
            "predicted_probability": probability,
        }

    edge_cases = [
        None,
        NAN,
        INFINITY,
        -1.0,
        -0.0,
        0.0,
        0.07,
        0.29,
        0.3,
        0.30001,
        0.57,
        1.0,
        1.01,
    ]
    rows = [make_score("tied", rng.randrange(2), 0.5) for _ in range(200)]
    rows += [
        make_score("calm", 0, 0.1),
        make_score("Calm", 1, 0.9),
        make_score("", 1, None),
    ]
    for _ in range(400):
        candidates = [rng.random(), round(rng.random(), 2), rng.choice(edge_cases)]
        probability = rng.choice(candidates)
        model_run, label = rng.choice(["tied", "b"]), rng.choice([0, 0, 1, 2, None])
        rows.append(make_score(model_run, label, probability))
    return rows


def _generate_areas() -> list[dict]:
    rings = {
        1: [(-4, -4), (-4, 0), (0, 0), (0, -4)],
        2: [(-4, 0), (-4, 6), (6, 6), (6, 0), (3, 0), (3, 4), (-1, 4), (-1, 0)],
        3: [(-9, -9), (9, 9), (9, -9), (-9, 9)],
        4: [(0, 0), (5, 5)],
        5: [(0, 0), (5, NAN), (5, 0)],
        6: [(0, 0), None, (5, 5), (5, 0)],
        40: None,
    }

    def to_point(vertex: tuple | None) -> dict | None:
        return vertex and {"latitude": vertex[0] / 1000, "longitude": vertex[1] / 1000}

    return [
        {
            "community_area": code,
            "area_name": None if code == 3 else "Twin",
            "residents": {2: 0, 3: None, 4: -5}.get(code, 1234),
            "boundary": ring and [to_point(vertex) for vertex in ring],
        }
        for code, ring in rings.items()
    ]
