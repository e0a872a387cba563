from destirank.operators.pivot import (
    build_count_maps,
    explode_count_maps,
    filter_count_maps,
)
from destirank.runtime.bounded import create_small_table
from destirank.runtime.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan


def test_count_maps_are_filtered_by_vocabulary_without_shuffle(spark):
    counts = [
        ("a", "action", "show", 2),
        ("a", "action", "rare", 1),
        ("b", "action_detail", "show", 3),
    ]
    maps_df = materialize(
        build_count_maps(
            create_small_table(
                spark, counts, "id string, family string, value string, amount bigint"
            )
        )
    )
    vocabulary_df = create_small_table(
        spark, [("action", "show"), ("action", "unused")], "family string, value string"
    )
    filtered_df = filter_count_maps(maps_df, vocabulary_df)
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert_same_rows(explode_count_maps(filtered_df), counts[:1])
    assert (
        filtered_df.count(),
        filter_count_maps(maps_df, vocabulary_df.limit(0)).count(),
    ) == (1, 0)
