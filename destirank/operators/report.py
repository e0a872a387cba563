"""Reports of actual and predicted destinations by signup year and three-letter country code.

Users are aggregated by destination first, so the country lookup is only joined to a small table of counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.functions.dates import account_year
from destirank.functions.ranking import top_label
from destirank.operators.aggregates import count_by_period
from destirank.operators.columns import union_all
from destirank.operators.joins import decode_label, lookup_country_code
from destirank.runtime.scratch import checkpoint
from destirank.schema import DESTINATION

# Upper bounds of the map's colour scales: one for typical countries, one for the most popular destination.
COLOUR_CAPS = {"z_small": 1_000, "z_large": 50_000}


def get_actual_destinations(train: DataFrame) -> DataFrame:
    """Return (id, country, account_year) for the labelled users."""
    return train.select("id", F.col(DESTINATION).alias("country"), account_year())


def get_predicted_destinations(
    scores: DataFrame, class_names: DataFrame, users: DataFrame
) -> DataFrame:
    """Return (model, id, country, account_year) with each model's top prediction for the scored users in `users`."""
    top_predictions = scores.select(
        "model", "id", top_label("probability").alias("class_code")
    )
    with_year = top_predictions.join(users.select("id", account_year()), "id")
    return decode_label(with_year, "class_code", class_names).select(
        "model", "id", "country", "account_year"
    )


def sum_by_country_code(
    counts: DataFrame,
    countries: DataFrame,
    group_keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Map `country` to `country_iso` and sum `sum_columns` by `group_keys` and country code."""
    with_iso_code = lookup_country_code(counts, "country", countries)
    return with_iso_code.groupBy(*group_keys, "country_iso").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


def build_destination_report(
    train: DataFrame, predictions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return (account_year, country_iso, counts) for actual and predicted destinations combined."""
    destinations = union_all(get_actual_destinations(train), predictions)
    return sum_by_country_code(
        count_by_period(destinations, "account_year", "country"),
        countries,
        ["account_year"],
        ["counts"],
    )


def _union_actual_and_predicted(train: DataFrame, predictions: DataFrame) -> DataFrame:
    actual = get_actual_destinations(train).withColumn("source", F.lit("actual"))
    return union_all(actual, predictions.withColumn("source", F.lit("predicted")))


def _count_by_source(
    destinations: DataFrame, countries: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    sources = ["actual", "predicted"]
    counts = destinations.groupBy(*group_keys, "country").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in sources]
    )
    return sum_by_country_code(counts, countries, group_keys, sources)


def build_forecast_report(
    train: DataFrame, predictions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the counts of `build_destination_report` with separate `actual` and `predicted` columns.

    Missing combinations of year and country code are filled with zeros.
    """
    counts = checkpoint(
        _count_by_source(
            _union_actual_and_predicted(train, predictions), countries, ["account_year"]
        )
    )
    # Safe to collect: years have four digits, so the number of distinct values is bounded.
    years = [
        row.account_year for row in counts.select("account_year").distinct().collect()
    ]
    country_year_grid = counts.select("country_iso").distinct()
    country_year_grid = country_year_grid.withColumn(
        "account_year", F.explode(array_literal(years, "int"))
    )
    grouped = (
        union_all(counts, country_year_grid)
        .fillna(0, ["actual", "predicted"])
        .groupBy("account_year", "country_iso")
    )
    totals = grouped.agg(
        F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted")
    )
    return totals.withColumn("counts", F.col("actual") + F.col("predicted"))


def build_backtest_report(
    scores: DataFrame, class_names: DataFrame, train: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count the actual and predicted destinations of scored training users by model, year and country code."""
    top_predictions = scores.select(
        "model", "id", top_label("probability").alias("class_code")
    )
    actual = get_actual_destinations(train).withColumnRenamed("country", "actual")
    comparison = decode_label(
        top_predictions.join(actual, "id"),
        "class_code",
        class_names,
        output="predicted",
    )
    unpivoted = comparison.unpivot(
        ["model", "account_year"], ["actual", "predicted"], "source", "country"
    )
    return _count_by_source(unpivoted, countries, ["model", "account_year"])


def list_years_by_country_code(
    train: DataFrame, predictions: DataFrame, countries: DataFrame
) -> DataFrame:
    """List the signup years for each country code, separately for actual and predicted destinations."""
    country_years = (
        _union_actual_and_predicted(train, predictions)
        .select("source", "country", "account_year")
        .distinct()
    )
    return (
        lookup_country_code(country_years, "country", countries)
        .groupBy("source", "country_iso")
        .agg(
            F.min("account_year").alias("first_year"),
            F.sort_array(F.collect_set("account_year")).alias("account_years"),
        )
    )


def build_map_frames(
    report: DataFrame, caps: Mapping[str, int] = COLOUR_CAPS
) -> DataFrame:
    """Assign a map frame index to each year in the report, and clamp the counts to each colour scale.

    The report has at most one row per year and country code, so a single-partition window is safe.
    """
    year = F.col("account_year")
    year_window = Window.orderBy("account_year")
    return report.filter(year.isNotNull()).select(
        "*",
        F.min(year).over(year_window).alias("start_year"),
        (F.dense_rank().over(year_window) - 1).alias("frame"),
        F.concat(F.lit("Year "), year.cast("string")).alias("frame_label"),
        *[
            F.least(F.greatest("counts", F.lit(1)), F.lit(cap)).alias(name)
            for name, cap in caps.items()
        ],
    )
