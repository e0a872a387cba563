"""Monitor the ranking quality of deployed models as ground-truth labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.functions.ranking import ndcg_at_rank, is_hit, top_labels
from destirank.operators.columns import union_all
from destirank.runtime.bounded import broadcast_if_small
from destirank.runtime.scratch import materialize
from destirank.schema import DESTINATION
from destirank.streaming.job import ROCKSDB_STATE_STORE_SETTINGS, StreamJob

_SUM_COLUMNS = ("n_scores", "n_matched", "gain", "n_hits")


def _sum_metrics_by_model(figures: DataFrame) -> DataFrame:
    return figures.groupBy("model").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


class RankingMonitor(StreamJob):
    """Compute each model's running NDCG@5 and accuracy from streams of scores and ground-truth labels.

    The stream-stream join on user ID has no watermark, so both sides stay in state indefinitely. Scores
    are reduced to their top five classes before they are buffered.
    """

    tables = {"figures": _sum_metrics_by_model}
    stateful = True
    settings = ROCKSDB_STATE_STORE_SETTINGS

    def __init__(self, spark: SparkSession, path: str, class_names: DataFrame):
        super().__init__(spark, path)
        codes_df = class_names.groupBy(F.col("country").alias(DESTINATION)).agg(
            F.min("class_code").alias("true_class")
        )
        self._codes = broadcast_if_small(materialize(codes_df))

    def plan(self, scores_df: DataFrame, users_df: DataFrame) -> DataFrame:
        top_classes_df = scores_df.select(
            "id", "model", top_labels("probability").alias("best")
        )
        labels_df = users_df.join(self._codes, DESTINATION, "left").select(
            "id", "true_class"
        )
        matched_df = top_classes_df.join(labels_df, "id").select(
            "model",
            F.lit(True).alias("is_match"),
            F.array_position("best", F.col("true_class")).alias("rank"),
        )
        return union_all(
            matched_df, scores_df.select("model", F.lit(False).alias("is_match"))
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        is_match, rank = F.col("is_match"), F.col("rank")
        agg_exprs = (
            F.count_if(~is_match),
            F.count_if(is_match),
            F.sum(ndcg_at_rank(rank)),
            F.sum(is_hit(rank)),
        )
        return {
            "figures": batch_df.groupBy("model")
            .agg(*agg_exprs)
            .toDF("model", *_SUM_COLUMNS)
        }

    def result(self) -> DataFrame:
        return self.store.read("figures").select(
            "model",
            "n_matched",
            (F.col("n_scores") - F.col("n_matched")).alias("n_waiting"),
            F.try_divide("gain", "n_matched").alias("ndcg"),
            F.try_divide("n_hits", "n_matched").alias("accuracy"),
        )
