"""Test streaming job recovery after mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from destirank.operators.users import union_cohorts
from destirank.runtime import files
from destirank.runtime.bounded import create_small_table
from destirank.sources.tables import Inputs, write_table
from destirank.streaming.events import FrequentValueTracker
from destirank.streaming.job import StreamJob, read_parquet_stream
from destirank.streaming.users import NewUserScorer


@pytest.fixture
def crashes(monkeypatch) -> set[str]:
    """Inject a failure just after each job's first commit and just before its second, restarting it both times."""
    crashed_paths = set()
    original_write_text = files.write_text
    original_start = StreamJob.start

    def write_text_with_crash(spark, path: str, text: str = "") -> None:
        crash_point = {"00000001": "after", "00000002": "before"}.get(
            path.rpartition("/_commits/")[2]
        )
        if crash_point != "before" or path in crashed_paths:
            original_write_text(spark, path, text)
        if crash_point and path not in crashed_paths:
            crashed_paths.add(path)
            raise RuntimeError("planned crash")

    def start_with_retry(job: StreamJob, *sources):
        query = original_start(job, *sources)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "planned crash" in str(error)
            return start_with_retry(job, *sources)
        return query

    monkeypatch.setattr(files, "write_text", write_text_with_crash)
    monkeypatch.setattr(StreamJob, "start", start_with_retry)
    return crashed_paths


def test_tracker_drops_values_that_are_no_longer_frequent(
    spark, awkward_folder, tmp_path
):
    schema = Inputs(spark, awkward_folder)["sessions"].schema
    tracker = FrequentValueTracker(spark, f"{tmp_path}/tracker")

    def ingest_and_get_frequent_values(action: str, event_count: int) -> set[str]:
        rows = [("u1", action, None, None, None, 1.0)] * event_count
        create_small_table(spark, rows, schema.toDDL()).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        tracker.start(
            read_parquet_stream(spark, f"{tmp_path}/landing", schema)
        ).awaitTermination()
        return {row.value for row in tracker.result().collect()}

    assert ingest_and_get_frequent_values("early", 2) == {"early"}
    assert ingest_and_get_frequent_values("flood", 300) == {"flood"}
