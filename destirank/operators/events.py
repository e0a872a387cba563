"""Aggregation of the event log into counts per id.

Counts are stored in long format, (id, family, value, amount), which needs no vocabulary and is additive across
batches. Events are always aggregated before joining a user table to avoid skew: a crawler that generates a third
of the log contributes only a few hundred rows to the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import is_missing, fill_null
from destirank.functions.numbers import (
    truncated_sum,
    combine_and_truncate,
    split_fixed_point,
)
from destirank.operators.aggregates import (
    count_by_key,
    pair_counts,
    value_counts,
    unpivot_values,
)
from destirank.operators.columns import fill_categorical, fill_numeric, project
from destirank.operators.event_chunks import count_per_id
from destirank.operators.joins import join_lookup
from destirank.runtime.scratch import checkpoint
from destirank.schema import (
    DESTINATION,
    EVENT_COUNT,
    FAMILIES,
    NULL_TOKEN,
    SECONDS,
    TOTAL,
    UNKNOWN,
)

COUNT_KEY = ("id", "family", "value")

# Families whose rare values are worth pruning, and action details that are uninformative regardless of frequency.
LONG_TAILED_FAMILIES = ("action", "action_detail")
MISSING_DETAIL_TOKENS = (NULL_TOKEN, UNKNOWN)


@dataclass(frozen=True)
class FrequencyThreshold:
    """A value is frequent if its event count strictly exceeds the smaller of `events` and `percent` of all events."""

    events: int = 100_000
    percent: float = 1

    def of(self, total_events: Column) -> Column:
        return F.least(F.lit(self.events), total_events * self.percent / 100)


DEFAULT_FREQUENCY_THRESHOLD = FrequencyThreshold()


def fill_event_nulls(sessions: DataFrame, fill_ids: bool = True) -> DataFrame:
    """Rename `user_id` to `id`, and fill missing strings with 'NULL' and missing seconds with 0.

    Pass `fill_ids=False` before joining with users, so that anonymous events cannot match any account.
    """
    events = project(
        sessions, keep=["user_id", *FAMILIES, SECONDS], rename={"user_id": "id"}
    )
    return fill_numeric(
        fill_categorical(events, None if fill_ids else FAMILIES, NULL_TOKEN)
    )


def _count_struct(
    value: Column | str, amount: Column, millionths: Column | int = 0
) -> Column:
    return F.struct(
        F.lit(value).alias("value"),
        amount.alias("amount"),
        F.lit(millionths).alias("millionths"),
    )


def compute_partial_counts(sessions: DataFrame, fill_ids: bool = True) -> DataFrame:
    """Compute additive partial counts, keeping fractional seconds in a `millionths` column.

    Both totals and all four families are computed in one scan and one shuffle. Rows are clustered by id, which keeps
    the partial counts compact when they are stored and merged.
    """
    families = [TOTAL, *FAMILIES]
    counts = count_per_id(
        fill_event_nulls(sessions, fill_ids).withColumn(TOTAL, F.lit(EVENT_COUNT)),
        families,
    )
    seconds_entry = {
        "columns": F.lit(0).cast("tinyint"),
        "values": F.lit(SECONDS),
        "amounts": F.col("whole"),
    }
    with_seconds = counts.withColumns(
        {
            name: F.array_prepend(name, element)
            for name, element in seconds_entry.items()
        }
    )
    position = F.col("at")
    return with_seconds.select("*", F.posexplode("values").alias("at", "value")).select(
        "id",
        F.get(F.lit(families), F.get("columns", position)).alias("family"),
        "value",
        F.get("amounts", position).alias("amount"),
        F.when(position == 0, F.col("millionths")).otherwise(0).alias("millionths"),
    )


def merge_partial_counts(tallies: DataFrame) -> DataFrame:
    """Merge the unioned partial counts of several batches into one row per key.

    Keys are unique within a batch, so map-side aggregation would only consume memory and spill. The rows are
    repartitioned by id before aggregating, which also improves compression.
    """
    grouped = tallies.repartition("id").groupBy(*COUNT_KEY)
    return grouped.agg(
        F.sum("amount").alias("amount"), F.sum("millionths").alias("millionths")
    )


def finalize_counts(tallies: DataFrame) -> DataFrame:
    """Convert merged partial counts to final counts, truncating seconds toward zero."""
    return tallies.select(
        *COUNT_KEY,
        combine_and_truncate(F.col("amount"), F.col("millionths")).alias("amount"),
    )


def compute_event_counts(sessions: DataFrame, fill_ids: bool = True) -> DataFrame:
    """Return (id, family, value, amount): for each id, two rows of family 'total' and one row per observed value.

    Equivalent to finalizing `compute_partial_counts`, but uses one native aggregation to allow predicate pushdown.
    """
    whole, millionths = split_fixed_point(SECONDS)
    events = fill_event_nulls(sessions, fill_ids)
    events = events.withColumns(
        {"whole": whole, "millionths": millionths, TOTAL: F.lit(EVENT_COUNT)}
    )
    is_total = F.col("family") == TOTAL
    aggregated_df = (
        unpivot_values(
            events,
            [TOTAL, *FAMILIES],
            keep=["id", "whole", "millionths"],
            name="family",
        )
        .groupBy(*COUNT_KEY)
        .agg(
            F.count("*").alias("events"),
            F.sum(F.when(is_total, F.col("whole"))).alias("whole"),
            F.sum(F.when(is_total, F.col("millionths"))).alias("millionths"),
        )
    )
    count_entry = _count_struct(F.col("value"), F.col("events"))
    seconds_entry = _count_struct(SECONDS, F.col("whole"), F.col("millionths"))
    entries = F.when(is_total, F.array(seconds_entry, count_entry)).otherwise(
        F.array(count_entry)
    )
    return finalize_counts(aggregated_df.select("id", "family", F.inline(entries)))


def compute_value_totals(
    sessions: DataFrame, families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Return (family, value, num) counts over the entire event log."""
    return value_counts(fill_event_nulls(sessions), families, name="family")


def filter_frequent_totals(
    totals: DataFrame, threshold: FrequencyThreshold = DEFAULT_FREQUENCY_THRESHOLD
) -> DataFrame:
    """Keep the frequent rows from `compute_value_totals` and add their `share` of all events. Scans `totals` twice."""
    total_events = (
        totals.groupBy("family")
        .agg(F.sum("num").alias("events"))
        .agg(F.max("events"))
        .scalar()
    )
    is_missing_detail = (F.col("family") == "action_detail") & F.col("value").isin(
        *MISSING_DETAIL_TOKENS
    )
    frequent_values = totals.filter(
        (F.col("num") > threshold.of(total_events)) & ~is_missing_detail
    )
    return frequent_values.withColumn("share", F.col("num") / total_events)


def find_frequent_values(
    sessions: DataFrame,
    families: Sequence[str] = LONG_TAILED_FAMILIES,
    threshold: FrequencyThreshold = DEFAULT_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Return (family, value, num) for the values frequent enough to become feature columns."""
    return filter_frequent_totals(
        checkpoint(compute_value_totals(sessions, families)), threshold
    ).drop("share")


def count_frequent_values(
    sessions: DataFrame, threshold: FrequencyThreshold = DEFAULT_FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return zero-filled (family, id, value, num) for all frequent values, for ids with at least one in that family."""
    values = unpivot_values(
        fill_event_nulls(sessions), LONG_TAILED_FAMILIES, keep=["id"], name="family"
    )
    counts = checkpoint(pair_counts(values, *COUNT_KEY))
    totals = counts.groupBy("family", "value").agg(F.sum("num").alias("num"))
    frequent_values = checkpoint(
        filter_frequent_totals(totals, threshold).select("family", "value")
    )
    count_map_expr = F.map_from_entries(F.collect_list(F.struct("value", "num"))).alias(
        "own"
    )
    count_maps = (
        join_lookup(counts, frequent_values, ["family", "value"], "left_semi")
        .groupBy("family", "id")
        .agg(count_map_expr)
    )
    values_by_family = frequent_values.groupBy("family").agg(
        F.collect_list("value").alias("value")
    )
    exploded_df = join_lookup(
        count_maps, values_by_family, ["family"], "inner"
    ).withColumn("value", F.explode("value"))
    return exploded_df.select(
        "family", "id", "value", fill_null(F.col("own")[F.col("value")], 0).alias("num")
    )


def compute_activity_totals(sessions: DataFrame) -> DataFrame:
    """Compute total seconds, the event count and each field's non-missing count per id."""
    count_aliases = {
        **{family: f"n_{family}" for family in FAMILIES},
        SECONDS: "n_secs",
    }
    return sessions.groupBy(fill_null("user_id", NULL_TOKEN).alias("id")).agg(
        truncated_sum(SECONDS).alias(SECONDS),
        F.count("*").alias(EVENT_COUNT),
        *[
            F.count_if(~is_missing(sessions.schema[name])).alias(alias)
            for name, alias in count_aliases.items()
        ],
    )


def count_actions_by_destination(train: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count users and events per destination and action, both in total and relative to the destination's user count."""
    users = train.select(
        F.col("id").alias("user_id"), F.col(DESTINATION).alias("country")
    )
    user_action_counts = pair_counts(
        fill_categorical(sessions, ["action"], NULL_TOKEN), "user_id", "action"
    )
    country_action_counts = (
        user_action_counts.join(users, "user_id")
        .groupBy("country", "action")
        .agg(F.sum("num").alias("n_events"), F.count("*").alias("n_users"))
    )
    return country_action_counts.join(
        count_by_key(users, "country", "all_users"), "country"
    ).select(
        *country_action_counts.columns,
        (F.col("n_users") / F.col("all_users")).alias("user_share"),
        (F.col("n_events") / F.col("all_users")).alias("events_per_user"),
    )
