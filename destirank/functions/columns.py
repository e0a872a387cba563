"""Helpers for column references, literals and missing values."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a typed, possibly empty array literal. Unlike `lit`, this avoids a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_missing(field: StructField) -> Column:
    """Return true for null and NaN. Empty strings and placeholder tokens do not count as missing."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def fill_null(value: Column | str, fallback: object) -> Column:
    """Replace nulls in `value` with the literal `fallback`."""
    return F.coalesce(value, F.lit(fallback))
