"""Data profiling of the input tables before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import is_missing, fill_null
from destirank.operators.aggregates import count_by_key, value_counts, unpivot_values
from destirank.operators.columns import union_all
from destirank.operators.users import (
    get_categorical_columns,
    get_chart_ages,
    with_calendar_parts,
)
from destirank.schema import (
    ACCOUNT_DATE_PARTS,
    ACTIVITY_DATE_PARTS,
    DESTINATION,
    TEXT_ATTRIBUTES,
)

_CHARTED_ACCOUNT_PARTS = (
    "date_account_created_year",
    "date_account_created_month",
    "date_account_created_day",
)


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, missing value count and the table's shape.

    Runs in a single pass and supports empty tables.
    """
    categorical_columns = get_categorical_columns(df)
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count_if(is_missing(field)).alias("n_missing"),
            F.lit(field.name in categorical_columns).alias("is_categorical"),
        )
        for position, field in enumerate(df.schema)
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def null_ratio(df: DataFrame) -> DataFrame:
    """Return the count and ratio of nulls and NaNs per column. The ratio is null for an empty table."""
    ratio = F.try_divide("n_missing", "n_rows").alias("null_ratio")
    return summarize_table(df).select("column_name", "data_type", "n_missing", ratio)


def _with_row_share(counts: DataFrame, df: DataFrame) -> DataFrame:
    return counts.withColumn(
        "share", F.try_divide("n", df.select(F.count("*")).scalar())
    )


def profile_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    """Return chart data (subject, value, n, share) for the missing values in each column of a table."""
    ratios = null_ratio(df).select(
        F.lit(table_name), "column_name", "n_missing", "null_ratio"
    )
    return ratios.toDF("subject", "value", "n", "share")


def profile_values(users: DataFrame) -> DataFrame:
    """Return chart data for the distributions of user attributes and date parts, before nulls are filled."""
    dated_users = with_calendar_parts(users).withColumnsRenamed(
        dict(zip(ACCOUNT_DATE_PARTS, _CHARTED_ACCOUNT_PARTS, strict=True))
    )
    counts = value_counts(
        dated_users,
        [
            *TEXT_ATTRIBUTES,
            "signup_flow",
            *ACTIVITY_DATE_PARTS,
            *_CHARTED_ACCOUNT_PARTS,
        ],
    )
    return _with_row_share(counts.toDF("subject", "value", "n"), users)


def profile_ages(users: DataFrame) -> DataFrame:
    """Return chart data for the age distribution, in whole years."""
    ages = get_chart_ages(users).select(F.format_string("%.0f", "age").alias("age"))
    return _with_row_share(
        value_counts(ages, ["age"]).toDF("subject", "value", "n"), users
    )


def compute_category_shift(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count and share in the 'train' and 'test' cohorts, flagging values unseen in training."""
    cohort_filters = {name: F.col("cohort") == name for name in ("train", "test")}
    counts = (
        unpivot_values(users, columns, keep=["cohort"])
        .groupBy("column_name", "value")
        .agg(
            *[
                F.count_if(in_cohort).alias(f"n_{name}")
                for name, in_cohort in cohort_filters.items()
            ]
        )
    )
    shares = [
        F.try_divide(
            f"n_{name}", users.filter(in_cohort).select(F.count("*")).scalar()
        ).alias(f"{name}_share")
        for name, in_cohort in cohort_filters.items()
    ]
    return counts.select("*", *shares, (F.col("n_train") == 0).alias("unseen"))


def count_destinations_by_attribute(
    users: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the destination distribution for each value of `columns`, along with the overall distribution."""
    labelled = users.withColumnRenamed(DESTINATION, "country")
    counts = (
        unpivot_values(labelled, columns, keep=["country"])
        .groupBy("column_name", "value", "country")
        .count()
    )
    overall_counts = count_by_key(labelled, "country", "n")
    return counts.join(_with_row_share(overall_counts, users), "country").select(
        "column_name",
        "value",
        "country",
        F.col("count").alias("n_users"),
        (
            F.col("count")
            / F.sum("count").over(Window.partitionBy("column_name", "value"))
        ).alias("share"),
        F.col("share").alias("overall_share"),
    )


def compute_session_coverage(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count ids and events by segment: train, test, unmatched (id matches no user) and anonymous (null id).

    Uses a union and a single aggregation by id instead of joining users to events.
    """
    combined_ids = union_all(
        users.select("id", "cohort"), sessions.select(F.col("user_id").alias("id"))
    )
    per_id = combined_ids.groupBy("id").agg(
        F.count_if(F.col("cohort").isNull()).alias("events"),
        *[
            (F.count_if(F.col("cohort") == name) > 0).alias(name)
            for name in ("train", "test")
        ],
    )
    has_id = F.col("id").isNotNull()
    event_count = F.col("events")
    segment_filters = {
        "train": F.col("train"),
        "test": F.col("test"),
        "unmatched": has_id & ~F.col("train") & ~F.col("test"),
        "anonymous": ~has_id,
    }
    segment_stats = [
        F.struct(
            F.lit(name).alias("segment"),
            F.count_if(in_segment & has_id).alias("n_ids"),
            F.count_if(in_segment & has_id & (event_count > 0)).alias("n_active"),
            fill_null(F.sum(F.when(in_segment, event_count)), 0).alias("n_events"),
        )
        for name, in_segment in segment_filters.items()
    ]
    totals = per_id.agg(
        F.array(*segment_stats).alias("entries"), F.sum(event_count).alias("all_events")
    )
    coverage = totals.select(F.inline("entries"), "all_events")
    return coverage.withColumn(
        "event_share", F.try_divide("n_events", "all_events")
    ).drop("all_events")
