"""Small synthetic test corpora. Edge cases and malformed texts are intentional."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from beatwatch.sources.tables import create_small_frame

# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "digest",
    "size",
    "count",
    "group",
    "keeper",
    "lines",
    "_crowded",
    "a.b c",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ré", "sö"]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random synthetic words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = split_words(text)
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate texts/rows/IDs."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n\v\f\n", None),
        (None, generate_text(1), "web"),
        (None, None, None),
        (5, generate_text(2), ""),
        (5, generate_text(2), ""),
        (5, generate_text(3), "books"),
        (6, generate_text(2), "Books"),
        (-7, generate_text(4, 200_000), "books"),
        (8, "x" * 50_000, "web"),
        (2**63 - 1, "É é \U0001f6a8 \x00 \x85 İ\r\nE e", "é"),
        (9, generate_text(5), None),
    ]


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return create_small_frame(spark, rows, StructType.fromDDL(schema))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows and add ``COLLIDING_COLUMNS``."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = create_df(spark, rows_with_source, "doc_id long, text string, source string")
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def check_and_extract_documents(df: DataFrame) -> list[tuple]:
    """Assert that ``COLLIDING_COLUMNS`` are unchanged and return (doc_id, text, source) tuples."""
    rows = df.collect()
    assert all(
        tuple(row[name] for name in COLLIDING_COLUMNS) == COLLIDING_COLUMNS
        for row in rows
    )
    return [(row.doc_id, row.text, row.source) for row in rows]


def run_sql(
    query: str, parameters: dict | None = None, **tables: DataFrame
) -> pa.Table:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.drop(*COLLIDING_COLUMNS).toArrow())
        return conn.sql(query, params=parameters).to_arrow_table()
