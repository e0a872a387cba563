"""Strict CSV field parsing.

Spark's CSV reader repairs malformed quoting, and its casts accept whitespace and suffixes. Loaders need to
detect such lines, so these expressions validate the format first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from destirank.functions.columns import array_literal

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"), unquoted_fields
    )


def nullify_missing_tokens(
    fields: Column, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens in the `fields` array with null."""
    token_array = array_literal(tokens, "string")
    return F.transform(
        fields, lambda field: F.when(~F.array_contains(token_array, field), field)
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a string field to `data_type`, returning null if it is invalid."""
    if isinstance(data_type, IntegralType):
        return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast(data_type))
    return field.try_cast(data_type)
