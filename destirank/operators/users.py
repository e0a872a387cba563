"""User profile cleaning and deduplication by record version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from destirank.functions.dates import date_parts, compact_timestamp_parts
from destirank.functions.numbers import truncate_toward_zero, zero_if_missing
from destirank.operators.columns import (
    columns_of_type,
    fill_categorical,
    fill_numeric,
    union_all,
)
from destirank.schema import (
    ACCOUNT_DATE_PARTS,
    ACTIVITY_DATE_PARTS,
    DESTINATION,
    NON_CATEGORICAL_COLUMNS,
)

AGE_LIMIT = 100

# Sort key for selecting a user's latest version. Seed rows have nulls here, so any delivered row supersedes them.
VERSION_COLUMNS = {
    "exported_at": "timestamp_ntz",
    "file_name": "string",
    "line_no": "bigint",
}


def union_cohorts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union all users, setting `cohort` to 'train' or 'test'. Test users have no destination."""
    unlabelled = test.drop(DESTINATION)
    return union_all(
        train.withColumn("cohort", F.lit("train")),
        unlabelled.withColumn("cohort", F.lit("test")),
    )


def with_calendar_parts(users: DataFrame) -> DataFrame:
    """Add year, month and day columns for the signup date (integers) and first activity date (strings)."""
    parts = [
        *date_parts("date_account_created"),
        *compact_timestamp_parts("timestamp_first_active"),
    ]
    return users.withColumns(
        dict(zip([*ACCOUNT_DATE_PARTS, *ACTIVITY_DATE_PARTS], parts, strict=True))
    )


def get_categorical_columns(users: DataFrame) -> list[str]:
    """Return the categorical attribute columns. They are selected by type, so new attributes need no code change."""
    return columns_of_type(users, StringType, NON_CATEGORICAL_COLUMNS)


def get_numeric_columns(users: DataFrame) -> list[str]:
    """Return the numeric attribute columns, excluding date parts."""
    return columns_of_type(
        users,
        NumericType,
        (*NON_CATEGORICAL_COLUMNS, "timestamp_first_active", *ACCOUNT_DATE_PARTS),
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Split dates into parts and fill missing values. The booking date is dropped to prevent target leakage."""
    numeric_columns = get_numeric_columns(users)
    categorical_columns = get_categorical_columns(users)
    filled = with_calendar_parts(
        fill_numeric(fill_categorical(users, categorical_columns), numeric_columns)
    )
    output_columns = [
        "cohort",
        "id",
        *ACCOUNT_DATE_PARTS,
        *ACTIVITY_DATE_PARTS,
        *numeric_columns,
        *categorical_columns,
        DESTINATION,
    ]
    return filled.select(*[name for name in output_columns if name in filled.columns])


def get_chart_ages(users: DataFrame) -> DataFrame:
    """Return truncated ages below `AGE_LIMIT`, which excludes birth years entered as ages. Missing ages become 0."""
    return users.select(
        truncate_toward_zero(zero_if_missing("age")).alias("age")
    ).filter(F.col("age") < AGE_LIMIT)


def stored_users_to_versions(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert rows of the user table to the input schema of `get_latest_versions`."""
    null_version_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in VERSION_COLUMNS.items()
    ]
    return users.select(
        *columns, *null_version_columns, F.lit(True).alias("was_stored")
    )


def accepted_lines_to_versions(
    accepted_lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Convert accepted lines from user files to the input schema of `get_latest_versions`."""
    return accepted_lines.select(
        *columns, *VERSION_COLUMNS, F.lit(False).alias("was_stored")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest record per id, preserving its nulls. The merge is order-independent and idempotent."""
    value_columns = [
        name for name in versions.columns if name not in ("id", "was_stored")
    ]
    latest = versions.groupBy("id").agg(
        F.max_by(F.struct(*value_columns), F.struct(*VERSION_COLUMNS)).alias("newest"),
        F.max("was_stored").alias("was_stored"),
    )
    return latest.select("id", "newest.*", "was_stored")
