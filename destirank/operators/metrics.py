"""Class ranking by predicted score, and ranking evaluation metrics.

Each prediction has an array of class scores (`probability` by default) and the index of its true class in `label`.
Unlabelled rows are excluded from all metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import fill_null
from destirank.functions.dates import to_date_string
from destirank.functions.ranking import (
    TOP_K,
    UNRANKED,
    dcg,
    ndcg_at_rank,
    ideal_dcg,
    is_hit,
    rank_of,
    top_label,
    top_labels,
)
from destirank.operators.aggregates import unpivot_values
from destirank.schema import DESTINATION, UNKNOWN

# Round mean scores to this many decimals before comparing, so floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def top_k_labels(
    predictions: DataFrame, k: int = TOP_K, scores: str = "probability"
) -> DataFrame:
    """Explode each row into up to `k` rows with a 1-based `rank`, `class_code`, and its score in place of the array."""
    ranked_df = predictions.select(
        "*", F.posexplode(top_labels(scores, k)).alias("rank", "class_code")
    )
    ranked_df = ranked_df.withColumns(
        {"rank": F.col("rank") + 1, scores: F.get(scores, F.col("class_code"))}
    )
    return ranked_df.filter(F.col(scores) > UNRANKED)


def with_true_rank(predictions: DataFrame, scores: str = "probability") -> DataFrame:
    """Keep the labelled rows and add the `rank` of their true class."""
    return predictions.filter(F.col("label").isNotNull()).withColumn(
        "rank", rank_of(F.col("label"), scores)
    )


def compute_ranking_metrics(
    predictions: DataFrame,
    group_by: Sequence[str] = (),
    k: int = TOP_K,
    scores: str = "probability",
) -> DataFrame:
    """Compute `n_users`, `accuracy` and `ndcg` at cutoff `k`, per group or overall."""
    rank = F.col("rank")
    metrics = F.avg(is_hit(rank)).alias("accuracy"), F.avg(ndcg_at_rank(rank, k)).alias(
        "ndcg"
    )
    return (
        with_true_rank(predictions, scores)
        .groupBy(*group_by)
        .agg(F.count("*").alias("n_users"), *metrics)
    )


def ndcg_by_cutoff(
    predictions: DataFrame, group_by: Sequence[str], max_k: int = TOP_K
) -> DataFrame:
    """Compute NDCG at every cutoff up to `max_k`. Per-rank counts are computed once and reused for all cutoffs."""
    rank = F.col("rank")
    k = F.col("k")
    n = F.col("count")
    rank_counts = with_true_rank(predictions).groupBy(*group_by, rank).count()
    return (
        rank_counts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
        .groupBy(*group_by, k)
        .agg(
            F.sum(n).alias("n_users"),
            F.sum(n * is_hit(rank, k)).alias("n_hits"),
            (F.sum(n * ndcg_at_rank(rank, k)) / F.sum(n)).alias("ndcg"),
        )
    )


def ndcg_by_segment(
    predictions: DataFrame, train: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute each model's NDCG@5 by destination, signup year, marketing channel and presence of events."""
    active_users = (
        sessions.select(F.col("user_id").alias("id"))
        .distinct()
        .withColumn("has_events", F.lit("yes"))
    )
    segments = train.join(active_users, "id", "left").select(
        "id",
        F.col(DESTINATION).alias("destination"),
        fill_null(to_date_string("date_account_created").substr(1, 4), UNKNOWN).alias(
            "account_year"
        ),
        fill_null("affiliate_channel", UNKNOWN).alias("affiliate_channel"),
        fill_null("has_events", "no").alias("has_events"),
    )
    gains = (
        with_true_rank(predictions)
        .select("id", "model", ndcg_at_rank(F.col("rank")).alias("gain"))
        .join(segments, "id")
    )
    return (
        unpivot_values(
            gains, segments.columns[1:], keep=["model", "gain"], name="dimension"
        )
        .groupBy("model", "dimension", F.col("value").alias("segment"))
        .agg(F.count("*").alias("n_users"), F.avg("gain").alias("ndcg"))
    )


def compute_confusion_matrix(
    predictions: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Count `n_users` per true and `predicted` class, with the group's `accuracy` on each row."""
    labelled_df = predictions.filter(F.col("label").isNotNull())
    grouped = labelled_df.groupBy(
        *group_by, "label", top_label("probability").alias("predicted")
    )
    n = F.col("n_users")
    group_window = Window.partitionBy(*group_by)
    n_correct = F.when(F.col("label") == F.col("predicted"), n).otherwise(0)
    accuracy = F.sum(n_correct).over(group_window) / F.sum(n).over(group_window)
    return grouped.agg(F.count("*").alias("n_users")).withColumn("accuracy", accuracy)


def rank_by_score(score_col: str, *tiebreakers: Column | str) -> Column:
    """Return the dense rank (from 1) by descending score. Sorts in one task, so use on one row per model or setting."""
    return F.dense_rank().over(
        Window.orderBy(F.round(score_col, SCORE_DECIMALS).desc(), *tiebreakers)
    )


def rank_models(fold_scores: DataFrame) -> DataFrame:
    """Rank models by unweighted mean accuracy across folds, breaking ties by ascending model name."""
    mean_scores = fold_scores.groupBy("model").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("ndcg").alias("mean_ndcg"),
    )
    return mean_scores.withColumn("place", rank_by_score("mean_accuracy", "model"))


def with_graded_dcg(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Add `dcg`, `ideal_dcg` and `ndcg`, computed from the arrays of `relevance` grades and `scores`."""
    dcg_df = df.withColumns(
        {"dcg": dcg("relevance", "scores", k), "ideal_dcg": ideal_dcg("relevance", k)}
    )
    return dcg_df.withColumn("ndcg", F.try_divide("dcg", "ideal_dcg"))
