"""Extract date parts by substring. Dates are not validated against the calendar, and bad values never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _format_as_string(col_name: str, pattern: str) -> Column:
    """Cast the column to string, formatting date and timestamp types with `pattern`."""
    text = F.col(col_name).cast("string")
    is_datetime = F.typeof(col_name).isin("date", "timestamp", "timestamp_ntz")
    return F.when(is_datetime, F.date_format(text, pattern)).otherwise(text)


def to_date_string(col_name: str) -> Column:
    """Return the date as a `yyyy-MM-dd` string, or null if it does not match that format."""
    text = _format_as_string(col_name, "yyyy-MM-dd")
    return F.when(text.rlike(_DATE_PATTERN), text)


def date_parts(col_name: str) -> tuple[Column, Column, Column]:
    """Return the year, month and day of a `yyyy-MM-dd` date as integers, or nulls for any other format."""
    text = to_date_string(col_name)
    return (
        text.substr(1, 4).cast("int"),
        text.substr(6, 2).cast("int"),
        text.substr(9, 2).cast("int"),
    )


def compact_timestamp_parts(col_name: str) -> tuple[Column, Column, Column]:
    """Return the year, month and day of a numeric timestamp starting with `yyyyMMdd`, as zero-padded strings."""
    text = _format_as_string(col_name, "yyyyMMdd")
    return text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)


def account_year() -> Column:
    """Return the user's signup year."""
    return date_parts("date_account_created")[0].alias("account_year")
