"""Extract typed values from JSON documents stored in a variant column.

The exports quote numbers and booleans inconsistently, so each value is extracted as a string and
then cast. Missing paths, JSON nulls, type mismatches and out-of-range values all yield null.

The expressions are SQL strings because a load projects dozens of them at once, and Spark parses
SQL much faster than Python can build the same expressions through the Column API.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    map_keys,
    nullif,
    regexp_replace,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from tillroll.model import COUNT, DATE, BOOLEAN, TIMESTAMP, MONEY, TEXT

# ASCII digits with an optional sign, fraction and exponent. No whitespace, currency or commas.
_MANTISSA = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?0*[0-9]{1,3})?\z"

# Numbers with extreme exponents are cast via double, as a decimal cast would expand every zero.
UNBOUNDED_EXPONENT_PATTERN = _MANTISSA + r"[eE][+-]?[0-9]+\z"

# Matches an unquoted JSON number in value position.
_UNQUOTED_NUMBER = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}\]])"
)

# Matches the start of an unquoted number that would lose precision or overflow in a variant:
# over 38 digits, or scientific notation exceeding the precision or range of a double.
_OVERSIZED_NUMBER = r"-?(?:(?:\.?[0-9]){39}|[0-9.]{16,}+[eE]|[0-9.]++[eE][+-]?[0-9]{3})"

# Supported date and timestamp range (years 1 to 9999), in epoch milliseconds.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def extract_text_sql(document: str, path: str) -> str:
    """Build SQL to extract a dotted path as text: strings unchanged, numbers as their digits."""
    return f"try_variant_get({document}, '$.{path}', 'string')"


def extract_array_sql(document: str, path: str, element_type: str = "variant") -> str:
    """Build SQL to extract the array at a dotted path, or null if missing or not an array."""
    return f"try_variant_get({document}, '$.{path}', 'array<{element_type}>')"


def cast_sql(column: str, data_type: DataType, money_scale: int = MONEY.scale) -> str:
    """Build SQL to cast a string column to one of the model's data types.

    Money is rounded to ``money_scale`` decimal places and counts to integers, half away from zero.
    Dates and timestamps are parsed from epoch milliseconds as UTC, ignoring the session time zone.
    """
    integer_digits = MONEY.precision - MONEY.scale
    money_expr = _decimal_sql(column, integer_digits + money_scale, money_scale)
    cast_exprs = {
        TEXT: column,
        BOOLEAN: f"CASE {column} WHEN 'true' THEN true WHEN 'false' THEN false END",
        MONEY: f"try_cast({money_expr} AS {MONEY.simpleString()})",
        COUNT: _bigint_sql(column),
        TIMESTAMP: _epoch_timestamp_sql(column),
        DATE: f"cast({_epoch_timestamp_sql(column)} AS date)",
    }
    return cast_exprs[data_type]


def _decimal_sql(column: str, precision: int, scale: int) -> str:
    direct_cast = f"try_cast({column} AS decimal({precision}, {scale}))"
    cast_via_double = (
        f"try_cast(try_cast({column} AS double) AS decimal({precision}, {scale}))"
    )
    return (
        f"CASE WHEN {column} RLIKE r'{NUMBER_PATTERN}' THEN {direct_cast} "
        f"WHEN {column} RLIKE r'{UNBOUNDED_EXPONENT_PATTERN}' THEN {cast_via_double} END"
    )


def _bigint_sql(column: str) -> str:
    return f"try_cast({_decimal_sql(column, 19, 0)} AS bigint)"


def _epoch_timestamp_sql(column: str) -> str:
    millis = _bigint_sql(column)
    return (
        f"CASE WHEN {millis} BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS} "
        f"THEN timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"
    )


def quote_oversized_numbers(column: str) -> Column:
    """Quote numbers in a JSON string that don't fit in a variant. Return null if there are none."""
    other_tokens = (
        rf'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_OVERSIZED_NUMBER})[-+.0-9eE]++)*+'
    )
    quoted = regexp_replace(
        column, rf"\G({other_tokens})({_UNQUOTED_NUMBER})", '$1"$2"'
    )
    return when(
        col(column).rlike(rf"[:,\[]\s*+{_OVERSIZED_NUMBER}"),
        nullif(quoted, col(column)),
    )


def quote_numeric_fields(column: str, keys: Sequence[str]) -> Column:
    """Quote the numeric values of ``keys`` in a JSON string to preserve their original text."""
    key_pattern = "|".join(map(re.escape, keys))
    return regexp_replace(
        column, rf'("(?:{key_pattern})"\s*+:\s*+)({_UNQUOTED_NUMBER})', '$1"$2"'
    )


def members(document: str) -> Column:
    """Convert a JSON object to a map. Return null for non-objects."""
    return try_variant_get(document, "$", "map<string,variant>")


def key_count(document: str) -> Column:
    """Count a JSON object's keys, including those with null values. Return null for non-objects."""
    return array_size(map_keys(members(document)))


def json_type(value: str) -> Column:
    """Return a value's JSON type: string, number, boolean, object, array or null."""
    return expr(f"""CASE substring_index(schema_of_variant({value}), '<', 1)
                WHEN 'STRING' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array'
                WHEN 'VOID' THEN 'null'
                ELSE 'number'
            END""")
