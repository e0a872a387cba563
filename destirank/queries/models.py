"""Queries that train, compare and tune classifiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from destirank.ml.base import Classifier
from destirank.ml.boosting import BoostingClassifier
from destirank.ml.forest import ForestClassifier
from destirank.ml.knn import KnnClassifier
from destirank.ml.naive_bayes import NaiveBayesClassifier
from destirank.ml.network import NeuralNetClassifier
from destirank.ml.spark_ml import LogisticClassifier
from destirank.ml.svm import LinearSvmClassifier
from destirank.ml.validation import cross_validate, with_folds
from destirank.operators.baseline import frequency_baselines
from destirank.plans import backtest, model_search, model_tables, prediction, scoring
from destirank.plans.features import build_training_matrix
from destirank.queries.sql_fragments import (
    DISCOUNTED_GAIN,
    TOP_1_HIT,
    IN_HOLDOUT,
    IN_SAMPLE,
    MATRIX_CTE,
)
from destirank.runtime.scratch import new_output_location, get_resumable_location
from destirank.sources.tables import Inputs

_FOLD_SCORE_COLUMNS = ("fold", "n_users", "accuracy", "mean_accuracy", "is_best")


def predict_destinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full prediction pipeline: holdout scores and top 5 destinations per user for six classifiers.

    Rerunning after an interruption reuses the models that already completed.
    """
    return prediction.predict_destinations(
        Inputs(spark, sf_dir), get_resumable_location(spark, "prediction", sf_dir)
    )


def _rank_with(
    classifier: Classifier,
    spark: SparkSession,
    sf_dir: str,
    select_features: bool = True,
) -> DataFrame:
    output_dir = new_output_location(spark, classifier.name)
    return prediction.rank_destinations(
        Inputs(spark, sf_dir), output_dir, classifier, select_features
    )


def rank_with_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with KNN (k=58) on all features."""
    return _rank_with(KnnClassifier(), spark, sf_dir, select_features=False)


KNN_RANKING_SQL = f"""
WITH {MATRIX_CTE},
sides AS (SELECT *, CASE WHEN cohort = 'test' THEN 'test' WHEN {IN_HOLDOUT} THEN 'holdout' END AS side FROM matrix),
distances AS MATERIALIZED (
    SELECT q.side AS cohort, q.id, c.id AS neighbour, c.country, list_distance(q.features, c.features) AS distance
    FROM (FROM sides WHERE side IS NOT NULL) q, (FROM sides WHERE cohort = 'train') c),
votes AS (
    FROM distances WHERE cohort = 'test' OR neighbour IN (SELECT id FROM sides WHERE side IS NULL)
    QUALIFY row_number() OVER (PARTITION BY cohort, id ORDER BY round(distance, 9), neighbour) <= 58),
shares AS (
    SELECT cohort, id, labels.country, avg((votes.country = labels.country)::INT) AS probability
    FROM votes, labels GROUP BY ALL)
SELECT cohort, id, row_number() OVER (PARTITION BY cohort, id ORDER BY probability DESC, country)::INT AS rank,
       country, probability
FROM shares QUALIFY rank <= 5"""


def rank_with_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with Gaussian naive Bayes on all features."""
    return _rank_with(NaiveBayesClassifier(), spark, sf_dir, select_features=False)


_NAIVE_BAYES_RANKS_CTE = """
fitted AS (
    SELECT f.part, p.country, s.position, s.x
    FROM (SELECT DISTINCT part FROM parts WHERE part IS NOT NULL) f
    JOIN parts p ON p.cohort = 'train' AND p.part IS DISTINCT FROM f.part JOIN scaled s USING (cohort, id)),
floors AS (
    SELECT part, 1e-9 * coalesce(nullif(max(spread), 0), 1) AS floor, max(n) AS everyone
    FROM (SELECT part, position, var_pop(x) AS spread, count(*) AS n FROM fitted GROUP BY ALL) GROUP BY part),
moments AS (
    SELECT part, country, position, avg(x) AS mean, var_pop(x) + min(floor) AS spread, count(*) / min(everyone) AS prior
    FROM fitted JOIN floors USING (part) GROUP BY ALL),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY part, id ORDER BY log_joint DESC, country)::INT AS rank
    FROM (SELECT part, id, m.country,
                 ln(min(prior)) - 0.5 * sum(ln(2 * pi() * spread) + (x - mean) * (x - mean) / spread) AS log_joint
          FROM parts JOIN scaled USING (cohort, id) JOIN moments m USING (part, position) GROUP BY ALL))"""

NAIVE_BAYES_RANKING_SQL = f"""
WITH {MATRIX_CTE},
parts AS (
    SELECT cohort, id, country_destination AS country,
           CASE WHEN cohort = 'test' THEN 'test' WHEN {IN_HOLDOUT} THEN 'holdout' END AS part
    FROM users),
{_NAIVE_BAYES_RANKS_CTE}
SELECT part AS cohort, id, rank, country, log_joint FROM ranks WHERE rank <= 5"""


def rank_with_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with multinomial logistic regression on the selected features."""
    return _rank_with(LogisticClassifier(), spark, sf_dir)


def rank_with_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with a random forest on the selected features."""
    return _rank_with(ForestClassifier(), spark, sf_dir)


def rank_with_neural_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with a small neural network on the selected features."""
    return _rank_with(NeuralNetClassifier(), spark, sf_dir)


def rank_with_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with boosted trees on the selected features."""
    return _rank_with(BoostingClassifier(), spark, sf_dir)


def rank_with_linear_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per user with a calibrated linear SVM on the selected features."""
    return _rank_with(LinearSvmClassifier(), spark, sf_dir)


def baseline_ndcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the overall and per-marketing-channel frequency baselines on the holdout set."""
    return frequency_baselines(Inputs(spark, sf_dir)["train_users"])


BASELINE_SQL = f"""
WITH users AS (
    SELECT coalesce(affiliate_channel, '-unknown-') AS channel, country_destination AS country, {IN_HOLDOUT} AS held_out
    FROM train_users),
overall AS (
    SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) AS rank
    FROM users WHERE NOT held_out GROUP BY country),
per_channel AS (
    SELECT channel, country, row_number() OVER (PARTITION BY channel ORDER BY coalesce(n, 0) DESC, overall.rank) AS rank
    FROM (SELECT DISTINCT channel FROM users) JOIN overall ON true
    LEFT JOIN (SELECT channel, country, count(*) AS n FROM users WHERE NOT held_out GROUP BY ALL)
    USING (channel, country))
SELECT 'overall' AS baseline, count(*) AS n_holdout, avg({DISCOUNTED_GAIN}) AS ndcg, avg({TOP_1_HIT}) AS accuracy
FROM users LEFT JOIN overall USING (country) WHERE held_out
UNION ALL
SELECT 'per_channel', count(*), avg({DISCOUNTED_GAIN}), avg({TOP_1_HIT})
FROM users LEFT JOIN per_channel USING (channel, country) WHERE held_out"""


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a model, then rank the top 5 destinations for each newly ingested user."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_output_location(spark, "saved-model")
    scoring.train_scorer(inputs, f"{output_dir}/scorer")
    return scoring.score_delivered_users(inputs, f"{output_dir}/scorer", output_dir)


def cross_validate_ndcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NDCG@5 for Gaussian naive Bayes with stratified 10-fold cross-validation on all training users."""
    matrix = build_training_matrix(Inputs(spark, sf_dir))
    scores_df = cross_validate(
        NaiveBayesClassifier(), matrix.preparation.scale(with_folds(matrix.encoded))
    )
    return scores_df.select(
        "fold",
        "n_users",
        "ndcg",
        F.avg("ndcg").over(Window.partitionBy()).alias("mean_ndcg"),
    )


CROSS_VALIDATED_NDCG_SQL = f"""
WITH {MATRIX_CTE},
parts AS (
    SELECT 'train' AS cohort, id, country_destination AS country,
           ((row_number() OVER (ORDER BY country_destination, id) - 1) % 10)::INT AS part
    FROM train_users),
{_NAIVE_BAYES_RANKS_CTE}
SELECT *, avg(ndcg) OVER () AS mean_ndcg
FROM (SELECT part AS fold, count(*) AS n_users, avg({DISCOUNTED_GAIN}) AS ndcg
      FROM parts LEFT JOIN ranks USING (part, id, country) GROUP BY part)"""


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank six untuned classifier families by 10-fold CV accuracy on the validation sample."""
    return model_search.compare_families(
        Inputs(spark, sf_dir), new_output_location(spark, "comparison")
    )


def compare_feature_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an event feature ablation: holdout NDCG@5 with all features, profile features and frequent event values."""
    return model_search.compare_feature_sets(Inputs(spark, sf_dir))


def holdout_optimism(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much data leakage in scaling and feature selection inflates the holdout score."""
    return model_search.measure_holdout_optimism(Inputs(spark, sf_dir))


def tune_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 10-fold CV accuracy on the validation sample for k from 1 to 59."""
    output_dir = new_output_location(spark, "tuned-knn")
    scores_df = model_search.tune(
        Inputs(spark, sf_dir), output_dir, KnnClassifier(), select_features=False
    )
    totals_df = scores_df.groupBy("k", "mean_accuracy", "is_best").agg(
        F.sum("n_correct").alias("n_correct")
    )
    return totals_df.select("k", "n_correct", "mean_accuracy", "is_best")


KNN_TUNING_SQL = f"""
WITH {MATRIX_CTE},
sample AS (
    SELECT *, (row_number() OVER (ORDER BY country, id) - 1) % 10 AS fold
    FROM matrix WHERE cohort = 'train' AND {IN_SAMPLE}),
near AS (
    SELECT q.id, c.country,
           row_number() OVER (PARTITION BY q.id ORDER BY round(list_distance(q.features, c.features), 9), c.id) AS rank
    FROM sample q JOIN sample c ON c.fold <> q.fold),
winners AS (
    SELECT k, id, country AS predicted FROM (SELECT *, unnest(range(rank, 60)) AS k FROM near) GROUP BY k, id, country
    QUALIFY row_number() OVER (PARTITION BY k, id ORDER BY count(*) DESC, country) = 1),
folds AS (
    SELECT k, fold, count(*) FILTER (predicted = country) AS correct, count(*) AS n
    FROM (SELECT id, fold, country, unnest(range(1, 60)) AS k FROM sample) LEFT JOIN winners USING (k, id) GROUP BY ALL)
SELECT k::INT AS k, sum(correct)::BIGINT AS n_correct, avg(correct / n) AS mean_accuracy,
       row_number() OVER (ORDER BY round(avg(correct / n), 9) DESC, k) = 1 AS is_best
FROM folds GROUP BY k"""


def tune_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 10-fold CV accuracy on the validation sample for 165 combinations of tree count and depth."""
    scores_df = model_search.tune(
        Inputs(spark, sf_dir),
        new_output_location(spark, "tuned-forest"),
        ForestClassifier(),
    )
    return scores_df.select("trees", "depth", *_FOLD_SCORE_COLUMNS)


def tune_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 10-fold CV accuracy on the validation sample for 18 combinations of boosting rounds and depth."""
    scores_df = model_search.tune(
        Inputs(spark, sf_dir),
        new_output_location(spark, "tuned-boosting"),
        BoostingClassifier(),
    )
    return scores_df.select("rounds", "depth", *_FOLD_SCORE_COLUMNS)


def tune_and_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search KNN, forest and boosting, then rank the top 5 destinations per holdout and test user with each."""
    return model_search.tune_and_predict(
        Inputs(spark, sf_dir), new_output_location(spark, "tuned-run")
    )


def backtest_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare NDCG@5 per signup year for logistic regression trained on prior years and the frequency baseline."""
    return backtest.backtest_by_year(Inputs(spark, sf_dir))


def blend_stored_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 5 destinations per scored user with the best weighted ensemble of the stored models."""
    return prediction.blend_stored_models(
        Inputs(spark, sf_dir), new_output_location(spark, "blend")
    )


def fit_penalised_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the regularized neural network on all training users and return its weights."""
    return model_tables.write_network(
        Inputs(spark, sf_dir), new_output_location(spark, "network")
    )


def fit_sequential_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit 60 sequential boosting rounds, each with one tree per destination, and return all tree nodes."""
    return model_tables.write_boosted_trees(
        Inputs(spark, sf_dir), new_output_location(spark, "boosted-trees")
    )
