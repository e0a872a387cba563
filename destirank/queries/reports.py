"""Queries that publish predictions and report destinations by year and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators import report
from destirank.operators.joins import decode_label, lookup_country_code
from destirank.operators.metrics import top_k_labels
from destirank.plans.reports import write_forecast, write_map_frames, write_report
from destirank.queries.sql_fragments import SCORES_CTE, YEAR, country_iso_sql
from destirank.runtime.bounded import collect_model_rows
from destirank.runtime.scratch import new_output_location
from destirank.schema import DESTINATION
from destirank.sources import prediction_files
from destirank.sources.country_list import read_country_list, write_country_list
from destirank.sources.tables import Inputs

REPORTED_MODEL = "legacy_trees"


def _get_reported_predictions(inputs: Inputs) -> DataFrame:
    scores_df = inputs["class_scores"].filter(F.col("model") == REPORTED_MODEL)
    return report.get_predicted_destinations(
        scores_df, inputs["class_names"], inputs["test_users"]
    )


def _list_stored_models(inputs: Inputs) -> list[str]:
    return [
        row.model
        for row in collect_model_rows(
            inputs["class_scores"].select("model").distinct(), "models"
        )
    ]


def _write_country_list(inputs: Inputs, output_dir: str) -> str:
    path = f"{output_dir}/countries.json"
    write_country_list(inputs["countries"], path)
    return path


_DESTINATIONS_CTE = f"""{SCORES_CTE},
destinations AS (
    SELECT source, account_year, {country_iso_sql("country")} AS country_iso
    FROM (SELECT 'actual' AS source, {YEAR} AS account_year, country_destination AS country FROM train_users
          UNION ALL
          SELECT 'predicted', {YEAR}, country FROM best JOIN test_users USING (id) WHERE model = '{REPORTED_MODEL}'))"""


def write_top_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each test user's top destination per stored model, then read the files back."""
    inputs = Inputs(spark, sf_dir)
    path = new_output_location(spark, "predictions")
    predictions_df = report.get_predicted_destinations(
        inputs["class_scores"], inputs["class_names"], inputs["test_users"]
    )
    prediction_files.write_predictions(
        predictions_df, path, _list_stored_models(inputs)
    )
    return prediction_files.read_predictions(spark, path)


TOP_PREDICTIONS_SQL = f"""
WITH {SCORES_CTE} SELECT model, id, country, {YEAR} AS account_year FROM best JOIN test_users USING (id)"""


def write_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each unlabelled user's top 5 destinations per stored model, then read the files back."""
    inputs = Inputs(spark, sf_dir)
    path = new_output_location(spark, "rankings")
    ranked_df = top_k_labels(inputs["class_scores"].filter(F.col("label").isNull()))
    decoded_df = decode_label(ranked_df, "class_code", inputs["class_names"])
    prediction_files.write_rankings(decoded_df, path, _list_stored_models(inputs))
    return prediction_files.read_rankings(spark, path)


RANKINGS_SQL = f"""
WITH {SCORES_CTE}
SELECT model, id, rank::INT AS rank, country FROM class_ranks LEFT JOIN class_names USING (class_code)
WHERE label IS NULL AND rank <= 5"""


def lookup_country_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the ISO alpha-3 code of each training user's destination in the JSON country list."""
    inputs = Inputs(spark, sf_dir)
    countries_df = read_country_list(
        spark, _write_country_list(inputs, new_output_location(spark, "country-list"))
    )
    return lookup_country_code(
        inputs["train_users"].select("id", F.col(DESTINATION).alias("country")),
        "country",
        countries_df,
    )


COUNTRY_CODES_SQL = f"""
SELECT id, country_destination AS country, {country_iso_sql("country_destination")} AS country_iso,
       (SELECT min(entry_no) FROM countries WHERE lower(alpha_2) = lower(country_destination)) AS entry_no
FROM train_users"""


def destination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count actual plus predicted first destinations by signup year and country code."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_output_location(spark, "destination-report")
    prediction_files.write_predictions(
        _get_reported_predictions(inputs), f"{output_dir}/predictions", [REPORTED_MODEL]
    )
    country_list_path = _write_country_list(inputs, output_dir)
    return write_report(
        inputs,
        f"{output_dir}/predictions",
        REPORTED_MODEL,
        country_list_path,
        output_dir,
    )


DESTINATION_REPORT_SQL = f"""
WITH {_DESTINATIONS_CTE} SELECT account_year, country_iso, count(*) AS counts FROM destinations GROUP BY ALL"""


def destination_map_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one map frame per year from the destination report, with counts clamped to two colour scales."""
    inputs = Inputs(spark, sf_dir)
    counts_df = report.build_destination_report(
        inputs["train_users"], _get_reported_predictions(inputs), inputs["countries"]
    )
    return write_map_frames(counts_df, new_output_location(spark, "map"))


MAP_FRAMES_SQL = f"""
SELECT *, min(account_year) OVER () AS start_year, (dense_rank() OVER (ORDER BY account_year) - 1)::INT AS frame,
       'Year ' || account_year AS frame_label, least(counts, 1000) AS z_small, least(counts, 50000) AS z_large
FROM ({DESTINATION_REPORT_SQL}) WHERE account_year IS NOT NULL"""


def report_codes_and_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the signup years in which each country code occurs among actual and predicted destinations."""
    inputs = Inputs(spark, sf_dir)
    return report.list_years_by_country_code(
        inputs["train_users"], _get_reported_predictions(inputs), inputs["countries"]
    )


CODES_AND_YEARS_SQL = f"""
WITH {_DESTINATIONS_CTE}
SELECT source, country_iso, min(account_year) AS first_year,
       list_sort(list_distinct(list(account_year))) AS account_years
FROM destinations GROUP BY ALL"""


def forecast_vs_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the yearly report: compare predicted and actual user counts by stored model, year and country code."""
    inputs = Inputs(spark, sf_dir)
    scores_df = inputs["class_scores"]
    class_names_df = inputs["class_names"]
    return report.build_backtest_report(
        scores_df, class_names_df, inputs["train_users"], inputs["countries"]
    )


BACKTEST_SQL = f"""
WITH {SCORES_CTE},
sides AS (
    SELECT model, {YEAR} AS account_year, unnest([true, false]) AS is_actual,
           unnest([country_destination, country]) AS destination
    FROM best JOIN train_users USING (id))
SELECT model, account_year, country_iso, count(*) FILTER (is_actual) AS actual,
       count(*) FILTER (NOT is_actual) AS predicted
FROM (SELECT *, {country_iso_sql("destination")} AS country_iso FROM sides) GROUP BY ALL"""


def forecast_to_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write boosted-tree predictions from the raw inputs, then build the yearly report from the saved file."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_output_location(spark, "forecast")
    write_forecast(inputs, f"{output_dir}/predictions")
    country_list_path = _write_country_list(inputs, output_dir)
    return write_report(
        inputs,
        f"{output_dir}/predictions",
        "boosting",
        country_list_path,
        output_dir,
        itemised=True,
    )
