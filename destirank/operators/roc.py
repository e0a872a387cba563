"""One-vs-rest ROC curves and AUC for DataFrames with a `label` column and a `probability` array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.operators.ordering import with_running_totals

_NUM_QUANTILES = 1_000
_SKETCH_ACCURACY = 2_000


def _explode_class_scores(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    labelled = predictions.filter(F.col("label").isNotNull())
    return labelled.select(
        *group_keys, "label", F.posexplode("probability").alias("class_code", "score")
    )


def _cumulative_counts_by_score(
    scores: DataFrame, group_keys: Sequence[str], is_positive: Column
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    score_counts = scores.groupBy(*group_keys, "score").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    return with_running_totals(
        score_counts, ["positives", "negatives"], [F.desc("score")], group_keys
    )


def _count_concordant_pairs() -> Column:
    """Aggregate per-score counts into the number of pairs where a positive outscores a negative. Ties count as half."""
    return F.sum(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )


def roc_curve(
    predictions: DataFrame, group_keys: Sequence[str], positive_class: int
) -> DataFrame:
    """Return one ROC point per distinct score of `positive_class`, without binning or downsampling."""
    scores = predictions.filter(F.col("label").isNotNull()).withColumn(
        "score", F.get("probability", positive_class)
    )
    return _cumulative_counts_by_score(
        scores, group_keys, F.col("label") == positive_class
    ).select(
        *group_keys,
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def roc_auc(predictions: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per class. The AUC is null for a class with no positives or no negatives."""
    class_keys = [*group_keys, "class_code"]
    score_counts = _cumulative_counts_by_score(
        _explode_class_scores(predictions, group_keys),
        class_keys,
        F.col("label") == F.col("class_code"),
    )
    return score_counts.groupBy(*class_keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.try_divide(
            _count_concordant_pairs(),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
    )


def approx_roc_auc(predictions: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Approximate `roc_auc` to within 0.002, in a single pass that shuffles only fixed-size sketches.

    Positive and negative scores are each approximated by evenly spaced quantiles. The error bound is
    rank-based, so it holds regardless of class imbalance or how tightly the scores are clustered.
    """
    class_keys = [*group_keys, "class_code"]
    quantile_levels = array_literal(
        [(i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)], "double"
    )
    is_positive = F.col("is_positive")
    score_quantiles = (
        _explode_class_scores(predictions, group_keys)
        .groupBy(
            *class_keys, (F.col("label") == F.col("class_code")).alias("is_positive")
        )
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("score", quantile_levels, _SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    score_counts = (
        score_quantiles.select(
            *class_keys, is_positive, "n", F.explode("quantiles").alias("score")
        )
        .repartition(*class_keys)
        .groupBy(*class_keys, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("n")).otherwise(0)).alias("n_positive"),
            F.max(F.when(~is_positive, F.col("n")).otherwise(0)).alias("n_negative"),
        )
        .withColumn(
            "running_positives",
            F.sum("positives").over(
                Window.partitionBy(*class_keys).orderBy(F.desc("score"))
            ),
        )
    )
    return score_counts.groupBy(*class_keys).agg(
        F.max("n_positive").alias("n_positive"),
        F.max("n_negative").alias("n_negative"),
        F.try_divide(
            _count_concordant_pairs(), F.sum("positives") * F.sum("negatives")
        ).alias("auc"),
    )
