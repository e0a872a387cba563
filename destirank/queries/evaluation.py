"""Queries that evaluate stored class scores and graded lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators import metrics, roc
from destirank.operators.joins import decode_label
from destirank.queries.sql_fragments import (
    DISCOUNTED_GAIN,
    TOP_1_HIT,
    SCORES_CTE,
    date_part,
    unpivot_sql,
)
from destirank.sources.tables import Inputs

CHARTED_CLASS = 2


def ndcg_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's NDCG@k for k from 1 to 5."""
    return metrics.ndcg_by_cutoff(Inputs(spark, sf_dir)["class_scores"], ["model"])


NDCG_BY_MODEL_SQL = f"""
WITH {SCORES_CTE}
SELECT model, k, count(*) AS n_users, count(*) FILTER (rank <= k) AS n_hits,
       avg(CASE WHEN rank <= k THEN 1 / log2(rank + 1) ELSE 0 END) AS ndcg
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM true_ranks) GROUP BY model, k"""


def ndcg_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NDCG@5 by destination, year, channel and presence of events, to show where each model underperforms."""
    inputs = Inputs(spark, sf_dir)
    return metrics.ndcg_by_segment(
        inputs["class_scores"], inputs["train_users"], inputs["sessions"]
    )


NDCG_BY_SEGMENT_SQL = f"""
WITH {SCORES_CTE},
segments AS (
    SELECT model, rank, country_destination AS destination, coalesce({date_part(1, 4)}, '-unknown-') AS account_year,
           coalesce(affiliate_channel, '-unknown-') AS affiliate_channel,
           CASE WHEN id IN (SELECT user_id FROM sessions) THEN 'yes' ELSE 'no' END AS has_events
    FROM true_ranks JOIN train_users USING (id))
SELECT model, column_name AS dimension, value AS segment, count(*) AS n_users, avg({DISCOUNTED_GAIN}) AS ndcg
FROM {unpivot_sql("segments", ("destination", "account_year", "affiliate_channel", "has_events"), "model, rank,")}
GROUP BY ALL"""


def rank_models_by_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the stored models by mean accuracy across folds."""
    scores = Inputs(spark, sf_dir)["class_scores"].filter(F.col("fold").isNotNull())
    return metrics.rank_models(
        metrics.compute_ranking_metrics(scores, ["model", "fold"])
    )


MODEL_RANKS_SQL = f"""
WITH {SCORES_CTE}
SELECT model, count(*)::INT AS n_folds, avg(accuracy) AS mean_accuracy, avg(ndcg) AS mean_ndcg,
       row_number() OVER (ORDER BY round(avg(accuracy), 9) DESC, model)::INT AS place
FROM (SELECT model, fold, avg({TOP_1_HIT}) AS accuracy, avg({DISCOUNTED_GAIN}) AS ndcg
      FROM true_ranks WHERE fold IS NOT NULL GROUP BY ALL)
GROUP BY model"""


def accuracy_and_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored model's accuracy and confusion matrix."""
    inputs = Inputs(spark, sf_dir)
    matrix = metrics.compute_confusion_matrix(inputs["class_scores"], ["model"])
    names = inputs["class_names"]
    df = decode_label(
        decode_label(matrix, "label", names, "true_country"),
        "predicted",
        names,
        "predicted_country",
    )
    return df.select(
        "model",
        "label",
        "predicted",
        "true_country",
        "predicted_country",
        "n_users",
        "accuracy",
    )


CONFUSION_SQL = f"""
WITH {SCORES_CTE}
SELECT model, label, best.class_code::INT AS predicted, truth.country AS true_country,
       best.country AS predicted_country, count(*) AS n_users, min(accuracy) AS accuracy
FROM (SELECT *, avg((label = class_code)::INT) OVER (PARTITION BY model) AS accuracy
      FROM best WHERE label IS NOT NULL) best
LEFT JOIN class_names truth ON truth.class_code = label GROUP BY ALL"""


def graded_dcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute DCG@5 and NDCG@5 for each manually graded list."""
    return metrics.with_graded_dcg(Inputs(spark, sf_dir)["judged_lists"]).select(
        "list_id", "dcg", "ideal_dcg", "ndcg"
    )


GRADED_DCG_SQL = """
WITH entries AS (
    SELECT list_id, pow(2, grade) - 1 AS gain,
           row_number() OVER (PARTITION BY list_id ORDER BY score DESC, place) AS rank,
           row_number() OVER (PARTITION BY list_id ORDER BY grade DESC) AS ideal
    FROM (SELECT list_id, unnest(relevance) AS grade, unnest(scores) AS score, generate_subscripts(scores, 1) AS place
          FROM judged_lists))
SELECT *, dcg / nullif(ideal_dcg, 0) AS ndcg
FROM (SELECT list_id, coalesce(sum(gain / log2(rank + 1)) FILTER (rank <= 5), 0) AS dcg,
             coalesce(sum(gain / log2(ideal + 1)) FILTER (ideal <= 5), 0) AS ideal_dcg
      FROM judged_lists LEFT JOIN entries USING (list_id) GROUP BY list_id)"""


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve of `CHARTED_CLASS` for each stored model."""
    return roc.roc_curve(
        Inputs(spark, sf_dir)["class_scores"], ["model"], CHARTED_CLASS
    )


ROC_CURVE_SQL = """
WITH scores AS (
    SELECT model, probability[3] AS threshold, (label = 2)::INT AS positive FROM class_scores WHERE label IS NOT NULL)
SELECT DISTINCT model, threshold, (sum(positive) OVER above)::BIGINT AS true_positives,
       (sum(1 - positive) OVER above)::BIGINT AS false_positives,
       sum(positive) OVER above / nullif(sum(positive) OVER (PARTITION BY model), 0) AS tpr,
       sum(1 - positive) OVER above / nullif(sum(1 - positive) OVER (PARTITION BY model), 0) AS fpr
FROM scores WINDOW above AS (PARTITION BY model ORDER BY threshold DESC)"""


def roc_auc_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per stored model and class."""
    return roc.roc_auc(Inputs(spark, sf_dir)["class_scores"], ["model"])


ROC_AUC_SQL = f"""
WITH {SCORES_CTE},
midranks AS (
    SELECT model, class_code, label = class_code AS positive,
           rank() OVER (PARTITION BY model, class_code ORDER BY score)
               + (count(*) OVER (PARTITION BY model, class_code, score) - 1) / 2 AS midrank
    FROM class_ranks WHERE label IS NOT NULL)
SELECT model, class_code, n_positive, n_negative,
       (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT model, class_code, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
             sum(midrank) FILTER (positive) AS rank_sum
      FROM midranks GROUP BY ALL)"""
