from destirank.operators.events import (
    merge_partial_counts,
    compute_event_counts,
    finalize_counts,
    compute_partial_counts,
)
from destirank.runtime.bounded import create_small_table
from destirank.schema import SESSIONS
from tests.support import assert_same_rows, get_executed_plan


def test_merge_partial_counts_skips_map_side_aggregation(spark):
    rows = [("a", "total", "secs_elapsed", 2, 600_000)] * 2 + [
        (None, "action", "show", 1, 0)
    ]
    schema = "id string, family string, value string, amount bigint, millionths bigint"
    merged_df = merge_partial_counts(create_small_table(spark, rows, schema))
    assert "Aggregate" not in get_executed_plan(merged_df).split("Exchange")[-1]
    assert_same_rows(
        merged_df, [("a", "total", "secs_elapsed", 4, 1_200_000), rows[-1]]
    )


def test_chunked_partial_counts_match_single_aggregation(spark, settings, monkeypatch):
    # Synthetic session events.
    durations = 0.7, 0.7, -2.25, None, float("nan")
    events = [
        (user_id, "show", None, "show", str(secs), secs)
        for secs in durations
        for user_id in ("a", None, "NULL", "a")
    ]
    sessions_df = create_small_table(spark, events, SESSIONS.toDDL())
    assert "Aggregate" not in get_executed_plan(compute_partial_counts(sessions_df))

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr("destirank.operators.event_chunks._CHUNK_BYTES", 1)
    for fill_ids in True, False:
        assert_same_rows(
            finalize_counts(compute_partial_counts(sessions_df, fill_ids)),
            compute_event_counts(sessions_df, fill_ids),
        )
    assert compute_partial_counts(sessions_df.limit(0)).isEmpty()
