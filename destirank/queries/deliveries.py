"""Queries that load delivered CSV files and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators.columns import union_all
from destirank.plans.deliveries import EventCountTable, UserTable, load_files
from destirank.queries.sql_fragments import (
    CURRENT_USERS_CTE,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    SESSION_LINES_CTE,
    USER_LINES_CTE,
    build_event_ctes,
    unpivot_sql,
)
from destirank.runtime.scratch import new_output_location
from destirank.schema import SESSIONS, TRAIN_USERS
from destirank.sources.csv_files import infer_types
from destirank.sources.deliveries import (
    SESSION_FILE_LAYOUT,
    USER_FILE_LAYOUT,
    FileLayout,
    deduplicate_lines,
    split_text_fields,
)
from destirank.sources.tables import Inputs
from destirank.sources.waves import files_in_waves


def load_users_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse delivered user CSV lines into typed rows, quarantining invalid lines."""
    return load_files(
        Inputs(spark, sf_dir)["user_csv_lines"],
        USER_FILE_LAYOUT,
        new_output_location(spark, "loaded-users"),
    )


LOADED_USERS_SQL = (
    f"WITH {USER_LINES_CTE} SELECT * EXCLUDE (exported_at) FROM user_lines"
)


def load_sessions_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse delivered event CSV lines into typed rows, deduplicating redeliveries but keeping repeated events."""
    return load_files(
        Inputs(spark, sf_dir)["session_csv_lines"],
        SESSION_FILE_LAYOUT,
        new_output_location(spark, "loaded-events"),
    )


LOADED_SESSIONS_SQL = (
    f"WITH {SESSION_LINES_CTE} SELECT * EXCLUDE (exported_at) FROM session_lines"
)


def infer_csv_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values. The type determines whether it is scaled or encoded."""
    inputs = Inputs(spark, sf_dir)

    def infer_source_types(source: str, table: str, layout: FileLayout) -> DataFrame:
        fields = (
            split_text_fields(deduplicate_lines(inputs[table]), layout)
            .filter("well_formed")
            .select(*layout.schema.names)
        )
        return infer_types(fields).select(F.lit(source).alias("source"), "*")

    user_types = infer_source_types("users", "user_csv_lines", USER_FILE_LAYOUT)
    return union_all(
        user_types,
        infer_source_types("sessions", "session_csv_lines", SESSION_FILE_LAYOUT),
    )


INFERRED_TYPES_SQL = f"""
WITH {USER_LINES_CTE}, {SESSION_LINES_CTE},
layouts AS (
    SELECT source, unnest(names) AS column_name, generate_subscripts(names, 1) - 1 AS position
    FROM (VALUES ('users', {TRAIN_USERS.names}), ('sessions', {SESSIONS.names})) AS given (source, names)),
fields AS (
    SELECT 'users' AS source, * FROM {unpivot_sql("user_fields", TRAIN_USERS.names, "well_formed,")}
    UNION ALL SELECT 'sessions', * FROM {unpivot_sql("session_fields", SESSIONS.names, "well_formed,")}),
kinds AS (
    SELECT *, CASE WHEN value IS NULL THEN 'missing'
                   WHEN regexp_full_match(value, {INTEGER_PATTERN})
                        AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
                   WHEN regexp_full_match(value, {NUMBER_PATTERN}) THEN 'decimal' ELSE 'text' END AS kind
    FROM fields WHERE well_formed)
SELECT *, CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
               ELSE 'double' END AS inferred_type
FROM (SELECT source, column_name, position::INT AS position, count(*) FILTER (kind = 'missing') AS n_missing,
             count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
             count(*) FILTER (kind = 'text') AS n_text
      FROM layouts LEFT JOIN kinds USING (source, column_name) GROUP BY ALL)"""


def upsert_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all delivered files into the training user table in batches, and return the updated table."""
    inputs = Inputs(spark, sf_dir)
    table = UserTable(spark, new_output_location(spark, "user-table"))
    table.seed(inputs["train_users"])
    for batch in files_in_waves(inputs["user_csv_lines"]):
        table.merge(batch)
    return table.read()


CURRENT_USERS_SQL = f"WITH {CURRENT_USERS_CTE} SELECT * FROM current_users"


def refresh_session_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all delivered files into the stored per-id counts in batches, and return the updated counts."""
    inputs = Inputs(spark, sf_dir)
    table = EventCountTable(spark, new_output_location(spark, "event-count-table"))
    table.seed(inputs["sessions"])
    for batch in files_in_waves(inputs["session_csv_lines"]):
        table.merge(batch)
    return table.read()


REFRESHED_COUNTS_SQL = f"""
WITH {SESSION_LINES_CTE},
all_events AS (FROM sessions UNION ALL SELECT {", ".join(SESSIONS.names)} FROM session_lines WHERE status = 'ok'),
{build_event_ctes("all_events")}
SELECT * FROM counts"""
