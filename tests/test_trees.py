"""Compare the distributed tree learners with recursive reference implementations and across partition layouts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from destirank.ml.shards import Shards


def test_shard_sums_are_correct_with_small_fan_in_and_cleared_cache(spark):
    df = spark.range(1_000).withColumn("shard", (F.col("id") % 23).cast("int"))

    def emit_partial_sums(shard, records):
        yield (0,), np.array([len(records), records["x"].sum()])
        yield (1, shard % 2), np.ones(1)

    with Shards(
        df, 23, np.dtype([("x", "i8")]), lambda batch: {"x": batch["id"]}, fan_in=3
    ) as shards:
        shards.sum(emit_partial_sums)
        spark.catalog.clearCache()
        totals = shards.sum(emit_partial_sums, finish=lambda _, sums: -sums)
    expected = {(0,): [-1_000, -499_500], (1, 0): [-12], (1, 1): [-11]}
    assert {key: sums.tolist() for key, sums in totals.items()} == expected
