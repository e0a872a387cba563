"""Streaming jobs that process accounts and delivered user files."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators.columns import union_all
from destirank.operators.report import get_actual_destinations, sum_by_country_code
from destirank.operators.users import (
    clean_users,
    accepted_lines_to_versions,
    get_latest_versions,
    stored_users_to_versions,
)
from destirank.plans.scoring import Scorer
from destirank.runtime.bounded import broadcast_if_small
from destirank.runtime.scratch import checkpoint
from destirank.schema import ACTIVITY_DATE_PARTS, DESTINATION
from destirank.sources.deliveries import USER_FILE_LAYOUT, get_valid_rows, parse_lines
from destirank.sources.store import Keep
from destirank.streaming.job import StreamJob

_DAY_AND_CHANNEL = (*ACTIVITY_DATE_PARTS, "affiliate_channel")
_REPORTED_COLUMNS = ("id", "date_account_created", DESTINATION)


def _get_latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest count per day and channel. Counts only increase, so the maximum is the latest."""
    return updates.groupBy(*_DAY_AND_CHANNEL).agg(F.max("n_users").alias("n_users"))


class FirstActivityCounter(StreamJob):
    """Count newly active users per day and channel. A late-arriving account updates its first-activity day."""

    tables = {"daily": _get_latest_counts}
    output_mode = "update"
    stateful = True

    def plan(self, *streams: DataFrame) -> DataFrame:
        return (
            clean_users(union_all(*streams))
            .groupBy(*_DAY_AND_CHANNEL)
            .agg(F.count("*").alias("n_users"))
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"daily": batch_df}

    def result(self) -> DataFrame:
        return self.store.read("daily")


class DestinationReporter(StreamJob):
    """Count users per signup year and country code from raw CSV lines, using each user's latest version.

    The report is updated incrementally: each batch looks up only the users it contains, decrements the
    counts of their previous groups and increments those of their current groups.
    """

    tables = {"users": get_latest_versions, "report": Keep.LATEST}

    def __init__(self, spark: SparkSession, path: str, countries: DataFrame):
        super().__init__(spark, path)
        self._countries = countries

    def seed(self, train_df: DataFrame) -> Self:
        """Commit the initial users and report unless the store is already seeded. Call before `start`."""
        if not self.store.has(0):
            users_df = stored_users_to_versions(train_df, _REPORTED_COLUMNS)
            self.store.commit(
                0,
                users=users_df,
                report=self._moves(entering=users_df, leaving=users_df.limit(0)),
            )
        return self

    def _moves(self, entering: DataFrame, leaving: DataFrame) -> DataFrame:
        added_df = get_actual_destinations(entering).withColumn("counts", F.lit(1))
        removed_df = get_actual_destinations(leaving).withColumn("counts", F.lit(-1))
        deltas_df = (
            union_all(added_df, removed_df)
            .groupBy("account_year", "country")
            .agg(F.sum("counts").alias("counts"))
        )
        return sum_by_country_code(
            deltas_df, self._countries, ["account_year"], ["counts"]
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df = get_valid_rows(parse_lines(batch_df, USER_FILE_LAYOUT))
        incoming_df = checkpoint(
            get_latest_versions(accepted_lines_to_versions(valid_df, _REPORTED_COLUMNS))
        )
        existing_df = checkpoint(
            self.store.read("users", keys=broadcast_if_small(incoming_df.select("id")))
        )
        deltas_df = self._moves(
            entering=get_latest_versions(existing_df.unionByName(incoming_df)),
            leaving=existing_df,
        )
        grouped = (
            self.store.read("report")
            .unionByName(deltas_df)
            .groupBy("account_year", "country_iso")
        )
        return {
            "users": incoming_df,
            "report": grouped.agg(F.sum("counts").alias("counts")).filter(
                F.col("counts") > 0
            ),
        }

    def result(self) -> DataFrame:
        return self.store.read("report")


class NewUserScorer(StreamJob):
    """Rank destinations for a stream of raw accounts using a fixed, pretrained scorer and stored event features."""

    tables = {"rankings": Keep.ALL}

    def __init__(
        self, spark: SparkSession, path: str, scorer: Scorer, encoded_events: DataFrame
    ):
        super().__init__(spark, path)
        self._scorer = scorer
        self._encoded_events = encoded_events

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        user_events_df = self._encoded_events.join(
            broadcast_if_small(batch_df.select("id")), "id", "left_semi"
        )
        return {"rankings": self._scorer.rank(batch_df, user_events_df).drop("is_true")}

    def result(self) -> DataFrame:
        score = F.col("score").alias(self._scorer.model.classifier.ranked_by)
        return self.store.read("rankings").select(
            "cohort", "id", "rank", "country", score
        )
