"""Popularity baselines that rank destinations by frequency alone, giving the score a classifier has to beat."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal, fill_null
from destirank.functions.ranking import TOP_K, ndcg_at_rank, is_hit
from destirank.functions.sampling import in_holdout
from destirank.runtime.scratch import checkpoint
from destirank.schema import DESTINATION, UNKNOWN


def _holdout_score(name: str, ranking: Column) -> Column:
    rank = F.array_position(ranking, F.col("country"))
    holdout_count = F.col("held_out")
    return F.struct(
        F.lit(name).alias("baseline"),
        fill_null(F.sum(holdout_count), 0).alias("n_holdout"),
        F.try_divide(
            F.sum(holdout_count * ndcg_at_rank(rank)), F.sum(holdout_count)
        ).alias("ndcg"),
        F.try_divide(F.sum(holdout_count * is_hit(rank)), F.sum(holdout_count)).alias(
            "accuracy"
        ),
    )


def frequency_baselines(train: DataFrame) -> DataFrame:
    """Compute holdout NDCG@5 and accuracy for an overall ranking and for a ranking per marketing channel.

    The overall ranking is used to break ties in each channel's ranking and to pad it.
    """
    counts = checkpoint(
        train.select(fill_null("affiliate_channel", UNKNOWN), DESTINATION, in_holdout())
        .toDF("channel", "country", "in_holdout")
        .groupBy("channel", "country")
        .agg(
            F.count_if("in_holdout").alias("held_out"),
            F.count_if(~F.col("in_holdout")).alias("fitted"),
        )
    )
    train_counts = counts.filter(F.col("fitted") > 0)
    overall_counts = train_counts.groupBy("country").agg(
        F.sum("fitted").alias("overall")
    )
    overall_top_k = overall_counts.orderBy(F.desc("overall"), "country").take(TOP_K)
    overall_ranking = array_literal([row.country for row in overall_top_k], "string")

    channel_window = Window.partitionBy("channel").orderBy(
        F.desc("fitted"), F.desc("overall"), "country"
    )
    channel_top_k = (
        train_counts.join(overall_counts, "country")
        .withColumn("rank", F.row_number().over(channel_window))
        .filter(F.col("rank") <= TOP_K)
        .groupBy("channel")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "country")))["country"].alias(
                "leaders"
            )
        )
    )
    channel_ranking = F.coalesce(
        F.array_union("leaders", overall_ranking), overall_ranking
    )

    scores = F.array(
        _holdout_score("overall", overall_ranking),
        _holdout_score("per_channel", channel_ranking),
    )
    return (
        counts.join(channel_top_k, "channel", "left")
        .agg(scores.alias("scores"))
        .select(F.inline("scores"))
    )
