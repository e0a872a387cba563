"""Test skewed joins where the lookup table is too large to broadcast and one hot key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from destirank.operators import encoding
from destirank.operators.joins import skew_join, filter_by_values
from destirank.runtime.bounded import MAX_BROADCAST_BYTES_KEY
from destirank.runtime.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def log(spark, settings):
    settings(
        {
            MAX_BROADCAST_BYTES_KEY: 2_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    user_id = F.when(F.col("id") % 3 == 0, "crawler").when(
        F.col("id") % 10 > 0, F.col("id").cast("string")
    )
    return materialize(
        spark.range(3_000).select(
            "id", user_id.alias("user_id"), F.expr("string(id % 2) AS gender")
        )
    )


def _count_shuffled_rows(node) -> int:
    written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return written + sum(
        _count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(log, how):
    lookup_df = log.filter("id < 1500").groupBy("user_id").count()
    assert_same_rows(
        skew_join(log, lookup_df, ["user_id"], how), log.join(lookup_df, "user_id", how)
    )


def test_hot_key_rows_are_not_shuffled(log):
    user_ids_df = materialize(log.filter("id < 1500").select("user_id").distinct())
    filtered_df = filter_by_values(log, "user_id", user_ids_df)
    assert sum(row.user_id == "crawler" for row in filtered_df.collect()) == 1_000
    non_hot_count = log.filter("user_id != 'crawler'").count()
    assert (
        0
        < _count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan())
        <= non_hot_count + user_ids_df.count()
    )


def test_ordinal_encode_shuffles_only_for_high_cardinality_column(log):
    df = log.dropna()
    dictionary_df = encoding.build_ordinal_dictionary(df, ["user_id", "gender"])
    encoded_df = encoding.ordinal_encode(df, ["user_id", "gender"], dictionary_df)
    assert get_executed_plan(encoded_df).count("SortMergeJoin") == 1
    codes = {(row.column_name, row.value): row.code for row in dictionary_df.collect()}
    assert_same_rows(
        encoded_df,
        [
            (row_id, codes["user_id", user], codes["gender", gender])
            for row_id, user, gender in df.collect()
        ],
    )
