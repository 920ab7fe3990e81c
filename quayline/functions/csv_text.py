"""Strict parsing of CSV files whose full contents are stored in a column.

Spark's CSV reader repairs malformed quoting, skips lines containing only spaces and casts leniently.
A load that accepts or rejects whole files must detect those errors, so these expressions do not
repair their input. Possessive quantifiers keep regex matching linear on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# The only formats accepted for each column type.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def lines(content: Column | str) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return split(content, r"\r?\n")


def has_valid_quoting(content: Column) -> Column:
    """Check whether all quoting in a file follows RFC 4180."""
    return content.rlike(_FILE_PATTERN)


def records(content: Column) -> Column:
    """Extract the non-empty records from a file with valid quoting, preserving quoted line breaks."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Empty fields become null, even if quoted."""
    matched_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    raw_fields = when(record.contains('"'), matched_fields).otherwise(
        split(record, ",")
    )
    return transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field, returning null if it is malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return field
    pattern = _TYPE_PATTERNS[data_type.simpleString()]
    return when(field.rlike(rf"\A(?:{pattern})\z"), field.try_cast(data_type))
