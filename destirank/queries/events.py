"""Queries over the event log."""

from pyspark.sql import DataFrame, SparkSession

from destirank.operators import events
from destirank.operators.aggregates import (
    pair_counts,
    rollup_pair_counts,
    unpivot_values,
)
from destirank.operators.joins import filter_by_values
from destirank.plans.event_log import (
    build_session_features,
    pivot_event_families,
    analyze_event_log,
)
from destirank.queries.sql_fragments import (
    EVENTS_CTE,
    TOTAL_SECONDS,
    USER_EVENTS_CTE,
    USERS_CTE,
)
from destirank.runtime.scratch import new_output_location
from destirank.schema import FAMILIES
from destirank.sources.tables import Inputs


def session_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's total seconds, event count and counts per action, action type, detail and device."""
    return build_session_features(
        Inputs(spark, sf_dir), new_output_location(spark, "session-features")
    )


SESSION_FEATURES_SQL = f"""
WITH {USERS_CTE}, {USER_EVENTS_CTE}
SELECT cohort, id, family, value, amount FROM users JOIN counts USING (id)
UNION ALL
SELECT cohort, id, 'total', unnest(['secs_elapsed', 'num_of_action']), 0 FROM users ANTI JOIN counts USING (id)"""


def explore_session_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full event log analysis and return each id's seconds and counts, with frequent values flagged."""
    return analyze_event_log(
        Inputs(spark, sf_dir), new_output_location(spark, "event-study")
    )


EVENT_LOG_ANALYSIS_SQL = f"""
WITH {EVENTS_CTE}
SELECT id, family, value, amount, num IS NOT NULL AS frequent FROM counts LEFT JOIN frequent USING (family, value)
WHERE family <> 'total' OR value = 'secs_elapsed'"""


def user_activity_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total seconds, event count and per-column non-missing counts for each id in the log."""
    return events.compute_activity_totals(Inputs(spark, sf_dir)["sessions"])


ACTIVITY_TOTALS_SQL = f"""
SELECT coalesce(user_id, 'NULL') AS id, {TOTAL_SECONDS} AS secs_elapsed, count(*) AS num_of_action,
       count(action) AS n_action, count(action_type) AS n_action_type, count(action_detail) AS n_action_detail,
       count(device_type) AS n_device_type, count(*) FILTER (NOT isnan(secs_elapsed)) AS n_secs
FROM sessions GROUP BY 1"""


def user_action_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per id and action."""
    return pair_counts(
        events.fill_event_nulls(Inputs(spark, sf_dir)["sessions"]), "id", "action"
    )


ACTION_COUNTS_SQL = (
    f"WITH {EVENTS_CTE} SELECT id, action, count(*) AS num FROM filled GROUP BY ALL"
)


def event_value_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event count, distinct id count and maximum events per id for each event value."""
    values = unpivot_values(
        events.fill_event_nulls(Inputs(spark, sf_dir)["sessions"]),
        FAMILIES,
        keep=["id"],
        name="family",
    )
    return rollup_pair_counts(
        pair_counts(values, "id", "family", "value"), "family", "value"
    )


EVENT_VALUE_TOTALS_SQL = f"""
WITH {EVENTS_CTE}
SELECT family, value, sum(amount)::BIGINT AS num, count(*) AS n_ids, max(amount) AS max_per_id
FROM counts WHERE family <> 'total' GROUP BY ALL"""


def frequent_event_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the actions and action details that are frequent enough to become feature columns."""
    return events.find_frequent_values(Inputs(spark, sf_dir)["sessions"])


FREQUENT_VALUES_SQL = f"WITH {EVENTS_CTE} SELECT * FROM frequent"


def frequent_action_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill nulls in the event log and filter it to frequent actions."""
    sessions = Inputs(spark, sf_dir)["sessions"]
    frequent_actions = events.find_frequent_values(sessions, ["action"]).select("value")
    return filter_by_values(
        events.fill_event_nulls(sessions), "action", frequent_actions
    )


FREQUENT_ACTION_EVENTS_SQL = f"""
WITH {EVENTS_CTE} SELECT * FROM filled WHERE action IN (SELECT value FROM frequent WHERE family = 'action')"""


def frequent_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return zero-filled counts of frequent actions and action details, for ids with at least one of them."""
    return events.count_frequent_values(Inputs(spark, sf_dir)["sessions"])


FREQUENT_VALUE_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT family, id, value, coalesce(amount, 0) AS num
FROM (SELECT DISTINCT family, id FROM counts JOIN frequent USING (family, value))
JOIN frequent USING (family) LEFT JOIN counts USING (family, id, value)"""


def wide_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each event family into a stored wide table, and read it back as one array of counts per id."""
    return pivot_event_families(
        Inputs(spark, sf_dir), new_output_location(spark, "wide-event-counts")
    )


WIDE_EVENT_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT family, id, list(coalesce(amount, 0) ORDER BY value) AS counts, sum(amount)::BIGINT AS total
FROM (SELECT DISTINCT family, id FROM event_values)
JOIN (SELECT DISTINCT family, value FROM event_values) USING (family)
LEFT JOIN counts USING (family, id, value) GROUP BY family, id"""


def actions_by_destination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute event and user counts, user share and events per user for each destination and action."""
    inputs = Inputs(spark, sf_dir)
    return events.count_actions_by_destination(
        inputs["train_users"], inputs["sessions"]
    )


ACTIONS_BY_DESTINATION_SQL = """
SELECT country, action, n_events, n_users, n_users / everyone AS user_share, n_events / everyone AS events_per_user
FROM (SELECT country_destination AS country, coalesce(action, 'NULL') AS action, count(*) AS n_events,
             count(DISTINCT id) AS n_users
      FROM sessions JOIN train_users ON user_id = id GROUP BY 1, 2)
JOIN (SELECT country_destination AS country, count(*) AS everyone FROM train_users GROUP BY 1) USING (country)"""
