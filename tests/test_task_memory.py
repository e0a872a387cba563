"""Tests that wide rows are packed and scored in batches to limit task memory."""

import numpy as np
from pyspark.sql import functions as F

from destirank.ml.base import predict_by_fold
from destirank.ml.shards import Shards
from tests.support import collect_column_by_id, make_points_table


def test_shard_is_packed_in_batches_and_sorted_by_id(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 64})
    df = spark.range(1_000).select(
        (F.col("id") * 37 % 1_000).alias("id"), F.lit(0).alias("shard")
    )
    record_dtype = np.dtype([("id", "i8"), ("packed_with", "i8")])
    with Shards(
        df,
        1,
        record_dtype,
        lambda batch: {"id": batch["id"], "packed_with": len(batch)},
    ) as shards:
        result = shards.sum(
            lambda _, records: [((0,), records["id"]), ((1,), records["packed_with"])]
        )
    assert result[0,].tolist() == list(range(1_000))
    assert result[1,].max() == 64


def test_wide_rows_are_scored_in_bounded_batches_by_fold_model(spark):
    points = np.zeros((600, 4_096))
    folds = np.arange(600) % 2
    points[:, 0] = np.arange(600)

    def predict(sign: int, batch: np.ndarray) -> np.ndarray:
        return np.column_stack([sign * batch[:, 0], np.full(len(batch), batch.nbytes)])

    scores = predict_by_fold(predict, {0: 1, 1: -1}, columns=("fold", "features"))
    result = collect_column_by_id(
        make_points_table(spark, points, folds=folds)
        .coalesce(1)
        .withColumn("found", scores),
        "found",
    )
    np.testing.assert_array_equal(result[:, 0], points[:, 0] * (1 - 2 * folds))
    assert result[:, 1].max() <= 8 * 2**20
