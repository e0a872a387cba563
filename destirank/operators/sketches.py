"""Approximate summaries in bounded memory, built on Spark's mergeable sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.operators.aggregates import unpivot_values
from destirank.operators.columns import union_all
from destirank.operators.events import DEFAULT_FREQUENCY_THRESHOLD, FrequencyThreshold

PERCENTILES = (1, 25, 50, 75, 90, 99)

# A frequent-items sketch that tracks c values overcounts by less than _OVERCOUNT_FACTOR * n_rows / c.
_OVERCOUNT_FACTOR = 3
_MAX_TRACKED = 200_000


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    threshold: FrequencyThreshold = DEFAULT_FREQUENCY_THRESHOLD,
    relative_error: float = 0.1,
    max_tracked: int = _MAX_TRACKED,
) -> DataFrame:
    """Return (column_name, value, estimate) for every value above the frequency threshold.

    Estimates never undercount, and overcount by at most `relative_error` times the threshold, so values
    just below it may be included. If a single sketch would exceed `max_tracked` items, the values are
    hash-partitioned across several sketches.
    """
    n_rows = df.count()
    cutoff = min(threshold.events, n_rows * threshold.percent / 100)
    n_tracked = (
        math.ceil(_OVERCOUNT_FACTOR * n_rows / (relative_error * cutoff))
        if n_rows
        else 1
    )
    n_shards = math.ceil(n_tracked / max_tracked)
    sketch_size = math.ceil(n_tracked / n_shards)
    sketches = (
        unpivot_values(df, columns)
        .groupBy("column_name", F.pmod(F.xxhash64("value"), F.lit(n_shards)))
        .agg(
            F.expr(f"approx_top_k(value, {sketch_size}, {sketch_size})").alias(
                "leaders"
            )
        )
    )
    top_values = sketches.select(
        "column_name", F.inline("leaders").alias("value", "estimate")
    )
    return top_values.filter(F.col("estimate") > cutoff)


def approx_distinct_per_value(
    df: DataFrame, columns: Sequence[str], key: str, relative_error: float = 0.015
) -> DataFrame:
    """Return (column_name, value, n, approx_keys) with each value's row count and approximate distinct key count."""
    grouped = unpivot_values(df, columns, keep=[key]).groupBy("column_name", "value")
    return grouped.agg(
        F.count("*").alias("n"),
        F.approx_count_distinct(key, relative_error).alias("approx_keys"),
    )


def approx_quantiles(
    measures: Mapping[str, DataFrame],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return (measure, pct, n, estimate) for each named single-column DataFrame, ignoring nulls and NaNs.

    Each estimate is an observed value with a rank error of at most n / `accuracy`.
    """

    def summarize_measure(name: str, df: DataFrame) -> DataFrame:
        values = df.select(df[0].cast("double").alias("value")).dropna()
        estimates = F.percentile_approx(
            "value", [pct / 100 for pct in percentiles], accuracy
        )
        return values.agg(
            F.lit(name).alias("measure"),
            F.count("*").alias("n"),
            estimates.alias("estimates"),
        )

    summaries = union_all(
        *[summarize_measure(name, df) for name, df in measures.items()]
    )
    exploded = summaries.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded.select(
        "measure", "pct", "n", F.get("estimates", F.col("place")).alias("estimate")
    )
