"""Streaming jobs that process events and delivered event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.functions.numbers import truncated_sum
from destirank.operators.aggregates import unpivot_values
from destirank.operators.columns import fill_categorical, union_all
from destirank.operators.events import (
    LONG_TAILED_FAMILIES,
    merge_partial_counts,
    filter_frequent_totals,
    finalize_counts,
    compute_partial_counts,
    compute_value_totals,
)
from destirank.runtime.bounded import broadcast_if_small
from destirank.runtime.scratch import checkpoint
from destirank.schema import FAMILIES, NULL_TOKEN, SECONDS
from destirank.sources import ledger
from destirank.sources.deliveries import (
    BAD_NUMBER,
    LINE_KEY,
    MALFORMED,
    OK,
    SESSION_FILE_LAYOUT,
    get_valid_rows,
    parse_lines,
    get_quarantined_lines,
)
from destirank.sources.store import Keep
from destirank.streaming.job import ROCKSDB_STATE_STORE_SETTINGS, StreamJob


class SessionFileLoader(StreamJob):
    """Load raw CSV lines as typed events and quarantine invalid ones. Redelivered lines are loaded only once."""

    tables = {"events": Keep.ALL, "quarantine": Keep.ALL, "ledger": ledger.merge}

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        parsed = checkpoint(
            parse_lines(ledger.unseen(batch_df, self.store), SESSION_FILE_LAYOUT)
        )
        return {
            "events": get_valid_rows(parsed),
            "quarantine": get_quarantined_lines(parsed),
            "ledger": ledger.entries(parsed),
        }

    def result(self) -> DataFrame:
        """Return each file's line counts by status and the total elapsed seconds of its accepted lines."""
        lines = union_all(
            self.store.read("events").withColumn("status", F.lit(OK)),
            self.store.read("quarantine"),
        )
        statuses = {
            "n_accepted": OK,
            "n_malformed": MALFORMED,
            "n_bad_number": BAD_NUMBER,
        }
        return lines.groupBy("file_name").agg(
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in statuses.items()
            ],
            truncated_sum(SECONDS).alias(SECONDS),
        )


class EventCounter(StreamJob):
    """Maintain event totals and counts per ID. Counts are additive, so each batch writes only its partial counts."""

    tables = {"counts": merge_partial_counts}

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"counts": compute_partial_counts(batch_df)}

    def result(self) -> DataFrame:
        return finalize_counts(self.store.read("counts"))


class FrequentValueTracker(StreamJob):
    """Track the currently frequent actions and action details in an event stream. State is one count per value."""

    tables = {"frequent": Keep.LATEST}
    output_mode = "complete"
    stateful = True

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return compute_value_totals(stream_df, LONG_TAILED_FAMILIES)

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"frequent": filter_frequent_totals(batch_df)}

    def result(self) -> DataFrame:
        return self.store.read("frequent")


def _aggregate_value_updates(updates: DataFrame) -> DataFrame:
    return updates.groupBy("family", "value").agg(
        F.max("n_events").alias("n_events"),
        F.min("first_exported_at").alias("first_exported_at"),
    )


class NewValueWatcher(StreamJob):
    """Detect values in raw CSV lines that are missing from a fixed (family, value) `vocabulary`.

    Known values are filtered out before deduplication, so state is kept only for lines with a new value.
    """

    tables = {"new_values": _aggregate_value_updates}
    output_mode = "update"
    stateful = True
    settings = ROCKSDB_STATE_STORE_SETTINGS

    def __init__(self, spark: SparkSession, path: str, vocabulary: DataFrame):
        super().__init__(spark, path)
        self._vocabulary = broadcast_if_small(vocabulary.select("family", "value"))

    def plan(self, stream_df: DataFrame) -> DataFrame:
        events_df = fill_categorical(
            get_valid_rows(parse_lines(stream_df, SESSION_FILE_LAYOUT)),
            FAMILIES,
            NULL_TOKEN,
        )
        return (
            unpivot_values(
                events_df, FAMILIES, keep=[*LINE_KEY, "exported_at"], name="family"
            )
            .join(self._vocabulary, ["family", "value"], "left_anti")
            .dropDuplicates([*LINE_KEY, "family"])
            .groupBy("family", "value")
            .agg(
                F.count("*").alias("n_events"),
                F.min("exported_at").alias("first_exported_at"),
            )
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"new_values": batch_df}

    def result(self) -> DataFrame:
        return self.store.read("new_values")
