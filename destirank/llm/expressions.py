"""SQL expressions shared by multiple operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from destirank.functions.columns import fill_null


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with Unicode replacement characters."""
    return F.make_valid_utf8(fill_null(text, ""))


def has_word(text: Column | str) -> Column:
    """Return true if `text` contains a word. Words are delimited by ASCII whitespace throughout this package."""
    return F.rlike(text, F.lit(r"[^\x20\x09-\x0D]"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
