"""Evaluate a classifier on the holdout, refit it on all training users, and rank destinations for new users."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.ranking import ndcg_at_rank
from destirank.functions.sampling import in_holdout
from destirank.ml.base import (
    ALL_ROWS_FOLD,
    ALWAYS_TRAIN_FOLD,
    Classifier,
    ClassifierModel,
)
from destirank.ml.blending import blend
from destirank.ml.catalog import production_classifiers
from destirank.ml.preparation import Preprocessor
from destirank.operators.joins import decode_label
from destirank.operators.metrics import top_k_labels
from destirank.plans.features import SelectedMatrix, build_feature_matrix
from destirank.plans.run_log import RunLog
from destirank.runtime.bounded import create_lookup_table
from destirank.runtime.scratch import materialize
from destirank.runtime.session import map_concurrently, run_concurrently
from destirank.schema import MODEL_INPUTS
from destirank.sources.prediction_files import write_predictions, write_rankings
from destirank.sources.tables import Inputs, write_table

log = logging.getLogger(__name__)

HOLDOUT_FOLD = 0


def with_holdout_folds(df: DataFrame) -> DataFrame:
    """Assign holdout users to their own fold and cohort, and test users to `ALL_ROWS_FOLD`."""
    is_test = F.col("cohort") == "test"
    fold = (
        F.when(is_test, ALL_ROWS_FOLD)
        .when(in_holdout(), HOLDOUT_FOLD)
        .otherwise(ALWAYS_TRAIN_FOLD)
    )
    cohort = F.when(F.col("fold") == HOLDOUT_FOLD, "holdout").otherwise(F.col("cohort"))
    return df.withColumn("fold", fold).withColumn("cohort", cohort)


def rank(
    model: ClassifierModel, df: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Return each scored user's top-k destinations, with the `score` that the model ranks by."""
    score_col = model.classifier.ranked_by
    return top_k_labels(model.transform(df), scores=score_col).select(
        F.lit(model.classifier.name).alias("model"),
        "cohort",
        "id",
        "account_year",
        "rank",
        preprocessor.country_of("class_code"),
        F.col(score_col).alias("score"),
        (F.col("class_code") == F.col("label")).alias("is_true"),
    )


def train_and_rank(
    classifier: Classifier, df: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Train the classifier and rank destinations for holdout and test users.

    Holdout users are scored by a model fit on the remaining training users, and test users by a model fit
    on all training users.
    """
    model = classifier.using(classes=len(preprocessor.labels)).fit_folds(
        df, [HOLDOUT_FOLD, ALL_ROWS_FOLD]
    )
    return rank(model, df, preprocessor)


def compute_holdout_scores(ranked: DataFrame) -> DataFrame:
    """Compute each model's holdout NDCG, returning (model, n_holdout, holdout_ndcg)."""
    user_count = F.count_if(F.col("rank") == 1)
    ndcg_sum = F.sum(
        F.when(F.col("is_true"), ndcg_at_rank(F.col("rank"))).otherwise(0.0)
    )
    holdout = ranked.filter(F.col("cohort") == "holdout")
    return holdout.groupBy("model").agg(
        user_count.alias("n_holdout"), (ndcg_sum / user_count).alias("holdout_ndcg")
    )


def publish_predictions(ranked: DataFrame, output: str) -> DataFrame:
    """Overwrite the `rankings` and `predictions` CSVs and the `holdout_scores` table; return a copy of the scores."""
    test = ranked.filter(F.col("cohort") == "test")
    scores, *_ = run_concurrently(
        ranked.sparkSession,
        lambda: write_table(compute_holdout_scores(ranked), f"{output}/holdout_scores"),
        lambda: write_rankings(test, f"{output}/rankings"),
        lambda: write_predictions(
            test.filter(F.col("rank") == 1), f"{output}/predictions"
        ),
    )
    score_rows = scores.collect()
    for model, user_count, ndcg in score_rows:
        log.info("%s: NDCG@5 is %.4f on %d holdout users.", model, ndcg, user_count)
    return create_lookup_table(ranked.sparkSession, score_rows, scores.schema.toDDL())


def rank_destinations(
    inputs: Inputs, output: str, classifier: Classifier, select_features: bool = True
) -> DataFrame:
    """Run the pipeline for a single classifier and return (cohort, id, rank, country) plus its ranking score."""
    matrix = build_feature_matrix(inputs)
    # Materialize only after feature selection; the full matrix is cheaper to rescale than to read back.
    features = with_holdout_folds(
        materialize(SelectedMatrix.fit(matrix).rows())
        if select_features
        else matrix.rows()
    )
    ranked = write_table(
        train_and_rank(classifier, features, matrix.preparation), f"{output}/ranked"
    )
    publish_predictions(ranked, output)
    return ranked.select(
        "cohort", "id", "rank", "country", F.col("score").alias(classifier.ranked_by)
    )


def predict_destinations(
    inputs: Inputs, output: str, classifiers: Sequence[Classifier] | None = None
) -> DataFrame:
    """Run the full pipeline: build and select features, then produce every classifier's holdout and test rankings.

    Feature generation and each model run as separate stages. Restarting an interrupted run skips the
    completed stages; rerunning a finished job starts from scratch and overwrites its outputs.
    """
    spark, classifiers = inputs.spark, classifiers or production_classifiers()
    if len({classifier.name for classifier in classifiers}) < len(classifiers):
        raise ValueError(
            "Outputs are named after the classifiers, so each kind can take part only once."
        )
    fingerprint = {
        "inputs": {name: inputs.signature(name) for name in MODEL_INPUTS},
        "models": {
            classifier.name: classifier.settings() for classifier in classifiers
        },
    }
    run_log = RunLog(spark, output, fingerprint)

    def write_features(path: str) -> None:
        selected = SelectedMatrix.fit(build_feature_matrix(inputs))
        run_concurrently(
            spark,
            lambda: write_table(with_holdout_folds(selected.rows()), f"{path}/rows"),
            lambda: selected.matrix.preparation.save(spark, f"{path}/preparation"),
            lambda: selected.write_report(spark, f"{output}/selection.json"),
        )

    feature_dir = run_log.stage("features", write_features)
    df = spark.read.parquet(f"{feature_dir}/rows")
    preprocessor = Preprocessor.load(spark, f"{feature_dir}/preparation")

    def run_model_stage(classifier: Classifier) -> str:
        return run_log.stage(
            classifier.name,
            lambda path: write_table(
                train_and_rank(classifier, df, preprocessor), path
            ),
        )

    ranked = spark.read.parquet(*map_concurrently(spark, run_model_stage, classifiers))
    scores = publish_predictions(ranked, output)
    run_log.finish()
    return ranked.join(scores, "model", "left").select(
        "model", "cohort", "id", "rank", "country", "holdout_ndcg"
    )


def blend_stored_models(inputs: Inputs, output: str) -> DataFrame:
    """Rank destinations for every scored id by blending the stored models, and write `rankings` for unlabelled ids."""
    top_k = top_k_labels(materialize(blend(inputs["class_scores"])), scores="score")
    ranked = decode_label(top_k, "class_code", inputs["class_names"])
    write_rankings(
        ranked.filter("NOT labelled").withColumn("model", F.lit("blend")),
        f"{output}/rankings",
    )
    return ranked.select(
        "id", "rank", "class_code", "country", "score", "labelled", "weights", "loss"
    )
