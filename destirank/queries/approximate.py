"""Approximate queries that accept a documented error in exchange for bounded memory or less computation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators import roc, sketches
from destirank.operators.aggregates import count_by_key
from destirank.operators.approximate_neighbours import approximate_neighbours
from destirank.operators.columns import fill_categorical
from destirank.operators.events import LONG_TAILED_FAMILIES
from destirank.plans.features import build_feature_matrix
from destirank.schema import EVENT_COUNT, FAMILIES, NULL_TOKEN, SECONDS
from destirank.sources.tables import Inputs


def approx_nearest_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each test user's 58 approximate nearest neighbours among training users, without comparing all pairs."""
    matrix = build_feature_matrix(Inputs(spark, sf_dir))
    features = matrix.rows()
    is_test = F.col("cohort") == "test"
    neighbours = approximate_neighbours(
        features.filter(is_test), features.filter(~is_test)
    )
    return neighbours.select(
        "id",
        "rank",
        "neighbour_id",
        matrix.preparation.country_of("neighbour_label"),
        "distance",
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate heavy hitters among the actions, action details and user ids in the event log."""
    events = fill_categorical(Inputs(spark, sf_dir)["sessions"], token=NULL_TOKEN)
    return sketches.approx_frequent_values(events, ["user_id", *LONG_TAILED_FAMILIES])


def approx_users_per_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct users per event value, which indicates how sparse its feature column will be."""
    events = fill_categorical(Inputs(spark, sf_dir)["sessions"], FAMILIES, NULL_TOKEN)
    user_counts = sketches.approx_distinct_per_value(events, FAMILIES, "user_id")
    return user_counts.toDF("family", "value", "n_events", "approx_users")


def approx_numeric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of age, event duration and events per id, for choosing bins and detecting outliers."""
    inputs = Inputs(spark, sf_dir)
    sessions = inputs["sessions"]
    event_counts = count_by_key(
        sessions.filter(F.col("user_id").isNotNull()), "user_id"
    )
    return sketches.approx_quantiles(
        {
            "age": inputs["train_users"].select("age"),
            SECONDS: sessions.select(SECONDS),
            EVENT_COUNT: event_counts.select("num"),
        }
    )


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate ROC AUC per stored model and class using quantile sketches."""
    return roc.approx_roc_auc(Inputs(spark, sf_dir)["class_scores"], ["model"])
