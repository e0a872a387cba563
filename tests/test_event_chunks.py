from destirank.ml.preparation import EventFeatureCounts, Preprocessor
from destirank.runtime.bounded import create_small_table
from destirank.schema import SESSIONS
from tests.support import get_executed_plan


def test_encode_events_sums_across_chunks_without_spark_aggregation(
    spark, settings, monkeypatch
):
    # Synthetic events.
    events = [
        (user, action, None, "x", "x", 0.25)
        for action in "aab"
        for user in ("u", "v", "u", None)
    ]
    events_df = create_small_table(spark, events, SESSIONS.toDDL())
    features = EventFeatureCounts.of(events_df).features
    assert "Aggregate" not in get_executed_plan(
        Preprocessor(features, ()).encode_events(events_df)
    )

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr("destirank.operators.event_chunks._CHUNK_BYTES", 1)
    encoded = sorted(Preprocessor(features, ()).encode_events(events_df).collect())
    assert [row.id for row in encoded] == ["u", "v"]
    for (_, indices, values), repeats, seconds in zip(
        encoded, (2, 1), (1, 0), strict=True
    ):
        common_counts = dict.fromkeys(
            ["num_of_action", "action_type=NULL", "action_detail=x", "device_type=x"],
            3 * repeats,
        )
        expected = common_counts | {
            "action=a": 2 * repeats,
            "action=b": repeats,
            "secs_elapsed": seconds,
        }
        assert sorted(
            zip([features[i].name for i in indices], values, strict=True)
        ) == sorted(expected.items())
