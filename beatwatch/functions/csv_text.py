"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader expects files, while ``from_csv`` parses a single record and tolerates malformed
quoting. Downloads arrive as whole files in a column and must be validated record by record.

A quoted value can only begin at the start of a field, so a stray quote invalidates one record,
while an unclosed opening quote consumes the rest of the text. All quantifiers are possessive, so
matching runs in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END = r"(?:\r?\n|\z)"
_RECORD = rf"(?!{_LINE_END})({_ANY_FIELD}(?:,{_ANY_FIELD})*+){_LINE_END}"
TERMINATED_RECORD = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+\r?\n"
_VALID_FIELD = rf'(?>{_QUOTED_FIELD_PREFIX}"|[^",]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"

# Matches a field and its comma in a well-formed record, capturing the content without outer quotes.
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def extract_first_record(text: Column) -> Column:
    return regexp_extract(text, _RECORD, 1)


def records(text: Column) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def fields(record: Column) -> Column:
    """Split a record into fields without outer quotes. Return null if its quoting is malformed."""
    field_contents = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_CONTENT), 1
    )
    unquoted_case = when(~record.contains('"'), split(record, ","))
    return unquoted_case.when(record.rlike(_VALID_RECORD), field_contents)


def value(field: Column) -> Column:
    """Unescape doubled quotes in an element of ``fields``. Return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))
