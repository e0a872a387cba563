"""Histograms and kernel density estimates of a numeric column, computed from value counts rather than raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import is_missing, fill_null
from destirank.operators.aggregates import count_by_key
from destirank.operators.ordering import with_running_totals
from destirank.runtime.bounded import create_small_table
from destirank.runtime.scratch import checkpoint

MAX_BINS = 50
DENSITY_POINTS = 100
_TAIL_BANDWIDTHS = 3
_MIN_DENSITY = 1e-100


def _frequencies(df: DataFrame, col_name: str) -> DataFrame:
    values = df.filter(~is_missing(df.schema[col_name])).select(
        F.col(col_name).cast("double").alias("value")
    )
    return count_by_key(values, "value", "n")


def exact_quantiles(
    frequencies: DataFrame, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated quantiles from a (value, n) frequency table of any cardinality."""
    cumulative_counts = with_running_totals(frequencies, ["n"], ["value"])
    quantiles = []
    for probability in probabilities:
        position = (F.col("total_n") - 1) * float(probability)
        lower = F.min(F.when(F.col("running_n") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("running_n") > F.ceil(position), F.col("value")))
        quantiles.append(lower + (upper - lower) * F.min(position % 1))
    return list(cumulative_counts.agg(*quantiles).first())


def _compute_bin_count(frequencies: DataFrame, n: int, span: float) -> int:
    """Compute the bin count with the Freedman-Diaconis rule, or the square root rule if the IQR is zero."""
    q1, q3 = exact_quantiles(frequencies, [0.25, 0.75])
    bins = (
        math.ceil(span / (2 * (q3 - q1) / math.cbrt(n))) if q3 > q1 else math.isqrt(n)
    )
    return max(1, min(MAX_BINS, bins))


def compute_histogram(
    df: DataFrame, col_name: str, bins: int | None = None
) -> DataFrame:
    """Return (bin, low, high, n, density) for equal-width bins, even empty ones. The last bin includes the maximum."""
    frequencies = checkpoint(_frequencies(df, col_name))
    n, low, high = frequencies.agg(F.sum("n"), F.min("value"), F.max("value")).first()
    if not n:
        return create_small_table(
            df.sparkSession,
            [],
            "bin int, low double, high double, n bigint, density double",
        )
    if low == high:
        low, high, bins = low - 0.5, high + 0.5, 1
    span = high - low
    bins = bins or _compute_bin_count(frequencies, n, span)

    bin_index = F.least(F.floor((F.col("value") - low) * bins / span), F.lit(bins - 1))
    bin_counts = frequencies.groupBy(bin_index.alias("bin")).agg(F.sum("n").alias("n"))
    all_bins = df.sparkSession.range(bins, numPartitions=1).toDF("bin")
    return all_bins.join(bin_counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (low + F.col("bin") * span / bins).alias("low"),
        (low + (F.col("bin") + 1) * span / bins).alias("high"),
        fill_null("n", 0).alias("n"),
        (fill_null("n", 0) / (n * span / bins)).alias("density"),
    )


def estimate_kernel_density(
    df: DataFrame,
    col_name: str,
    num_points: int = DENSITY_POINTS,
    bandwidth: float | None = None,
) -> DataFrame:
    """Return a Gaussian KDE as (point, x, density, bandwidth). The bandwidth defaults to Scott's rule.

    The result is empty if there are fewer than two distinct values.
    """
    frequencies = checkpoint(_frequencies(df, col_name))
    value, weight = F.col("value"), F.col("n")
    n, low, high, total = frequencies.agg(
        F.sum(weight), F.min(value), F.max(value), F.sum(value * weight)
    ).first()
    if low == high:
        return create_small_table(
            df.sparkSession, [], "point int, x double, density double, bandwidth double"
        )
    if bandwidth is None:
        sum_of_squares = frequencies.agg(
            F.sum(weight * (value - total / n) ** 2)
        ).first()[0]
        bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2

    start = low - _TAIL_BANDWIDTHS * bandwidth
    stop = high + _TAIL_BANDWIDTHS * bandwidth
    x = start + F.col("point") * ((stop - start) / (num_points - 1))
    density = F.sum(weight * F.exp(-0.5 * ((x - value) / bandwidth) ** 2)) / (
        n * bandwidth * math.sqrt(math.tau)
    )
    return (
        frequencies.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .groupBy("point")
        .agg(
            x.alias("x"),
            F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
            F.lit(float(bandwidth)).alias("bandwidth"),
        )
    )
