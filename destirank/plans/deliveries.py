"""Jobs that ingest delivered CSV files and merge them into stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators.events import (
    merge_partial_counts,
    finalize_counts,
    compute_partial_counts,
)
from destirank.operators.users import (
    accepted_lines_to_versions,
    get_latest_versions,
    stored_users_to_versions,
)
from destirank.runtime.bounded import create_small_table
from destirank.runtime.scratch import materialize
from destirank.schema import CSV_LINES, TRAIN_USERS
from destirank.sources import ledger
from destirank.sources.deliveries import (
    LINE_KEY,
    SESSION_FILE_LAYOUT,
    USER_FILE_LAYOUT,
    FileLayout,
    get_valid_rows,
    deduplicate_lines,
    find_header_mismatches,
    parse_lines,
    get_quarantined_lines,
)
from destirank.sources.store import Keep, Store
from destirank.sources.tables import write_tables

log = logging.getLogger(__name__)


def load_files(lines: DataFrame, layout: FileLayout, output: str) -> DataFrame:
    """Overwrite `accepted`, `quarantine` and `header_mismatches`, and return each line's status and parsed values."""
    parsed = materialize(parse_lines(deduplicate_lines(lines), layout))
    written_tables = write_tables(
        output,
        accepted=get_valid_rows(parsed),
        quarantine=get_quarantined_lines(parsed),
        header_mismatches=find_header_mismatches(lines, layout),
    )
    if mismatch := written_tables["header_mismatches"].first():
        log.warning(
            "Some headers differ from the schema, for example %s. See %s/header_mismatches.",
            mismatch,
            output,
        )
    return parsed.select(*LINE_KEY, "status", *layout.schema.names)


def _empty_lines_df(spark: SparkSession) -> DataFrame:
    return create_small_table(spark, [], f"{CSV_LINES.toDDL()}, status string")


class UserTable:
    """Table of training users, maintained by upserts from delivered files.

    Each row records its source file and line, so merges are idempotent and files can be merged in
    any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark, path, {"users": get_latest_versions, "quarantine": deduplicate_lines}
        )

    def seed(self, train: DataFrame) -> None:
        """Write the initial rows. Does nothing if the table is already seeded."""
        users = stored_users_to_versions(train, TRAIN_USERS.names)
        self.store.commit(
            0,
            users=users,
            quarantine=get_quarantined_lines(_empty_lines_df(self.store.spark)),
        )

    def merge(self, lines: DataFrame) -> None:
        parsed = materialize(parse_lines(lines, USER_FILE_LAYOUT))
        users = get_latest_versions(
            accepted_lines_to_versions(get_valid_rows(parsed), TRAIN_USERS.names)
        )
        self.store.commit(
            self.store.next_version(),
            users=users,
            quarantine=get_quarantined_lines(parsed),
        )

    def read(self) -> DataFrame:
        """Return the current users with an upsert `outcome` of 'kept', 'updated' or 'inserted'."""
        outcome = (
            F.when(F.col("line_no").isNull(), "kept")
            .when(F.col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return self.store.read("users").select(
            *TRAIN_USERS.names, outcome.alias("outcome")
        )


class EventCountTable:
    """Table of event counts per id, updated incrementally from delivered files without rescanning the full log.

    The counts and the ledger of processed lines are committed atomically, so each line is counted exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark,
            path,
            {
                "counts": merge_partial_counts,
                "ledger": ledger.merge,
                "quarantine": Keep.ALL,
            },
        )

    def seed(self, sessions: DataFrame) -> None:
        """Write the initial counts from the existing log. Does nothing if the table is already seeded."""
        self._commit(0, sessions, _empty_lines_df(self.store.spark))

    def merge(self, lines: DataFrame) -> None:
        parsed = materialize(
            parse_lines(ledger.unseen(lines, self.store), SESSION_FILE_LAYOUT)
        )
        self._commit(self.store.next_version(), get_valid_rows(parsed), parsed)

    def read(self) -> DataFrame:
        """Return the current counts as (id, family, value, amount)."""
        return finalize_counts(self.store.read("counts"))

    def _commit(self, version: int, events: DataFrame, lines: DataFrame) -> None:
        self.store.commit(
            version,
            counts=compute_partial_counts(events),
            ledger=ledger.entries(lines),
            quarantine=get_quarantined_lines(lines),
        )
