"""Queries that profile the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators import distributions, profiling, users
from destirank.operators.columns import union_all
from destirank.plans.profile import profile_inputs
from destirank.queries.sql_fragments import (
    AGES_CTE,
    CATEGORICAL_COLUMNS,
    USERS_CTE,
    date_part,
    unpivot_sql,
)
from destirank.runtime.scratch import new_output_location
from destirank.schema import (
    MODEL_INPUTS,
    NON_CATEGORICAL_COLUMNS,
    TABLES,
    TEXT_ATTRIBUTES,
)
from destirank.sources.tables import Inputs


def table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the shape, column types, missing values and categorical columns of the three input tables."""
    inputs = Inputs(spark, sf_dir)
    return union_all(
        *[
            profiling.summarize_table(inputs[name]).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in MODEL_INPUTS
        ]
    )


TABLE_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows, {len(TABLES[table])} AS n_columns,
           count(*) FILTER ({field.name} IS NULL OR (typeof({field.name}) = 'DOUBLE'
                            AND isnan(TRY_CAST({field.name} AS DOUBLE)))) AS n_missing,
           {field.dataType.simpleString() == "string" and field.name not in NON_CATEGORICAL_COLUMNS} AS is_categorical
    FROM {table}"""
    for table in MODEL_INPUTS
    for position, field in enumerate(TABLES[table])
)


def profile_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full data profile: missing-value rates, value counts for 15 user columns and the age distribution."""
    return profile_inputs(Inputs(spark, sf_dir), new_output_location(spark, "profile"))


_SIGNUP_PARTS = (
    "date_account_created_year",
    "date_account_created_month",
    "date_account_created_day",
)
USER_PROFILE_SQL = f"""
WITH {AGES_CTE},
parts AS (
    SELECT *, substr(timestamp_first_active::VARCHAR, 1, 4) AS timestamp_year,
           substr(timestamp_first_active::VARCHAR, 5, 2) AS timestamp_month,
           substr(timestamp_first_active::VARCHAR, 7, 2) AS timestamp_day,
           {date_part(1, 4)}::INT AS date_account_created_year, {date_part(6, 2)}::INT AS date_account_created_month,
           {date_part(9, 2)}::INT AS date_account_created_day
    FROM train_users)
SELECT 'missing' AS section, table_name AS subject, column_name AS value, n_missing AS n,
       n_missing / nullif(n_rows, 0) AS share
FROM ({TABLE_SUMMARY_SQL})
UNION ALL
SELECT 'values', column_name, value, count(*), count(*) / (SELECT count(*) FROM train_users)
FROM {unpivot_sql("parts", (*CATEGORICAL_COLUMNS, "signup_flow", *_SIGNUP_PARTS))}
WHERE value IS NOT NULL GROUP BY column_name, value
UNION ALL
SELECT 'age', 'age', age::BIGINT::VARCHAR, count(*), count(*) / (SELECT count(*) FROM train_users)
FROM ages GROUP BY age"""


def clean_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union training and test users, extract date parts, fill missing values and drop the booking date."""
    inputs = Inputs(spark, sf_dir)
    return users.clean_users(
        users.union_cohorts(inputs["train_users"], inputs["test_users"])
    )


CLEAN_USERS_SQL = f"WITH {USERS_CTE} SELECT * FROM users"


def age_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an equal-width histogram of training users' ages, deriving the bin count from the data."""
    ages_df = users.get_chart_ages(Inputs(spark, sf_dir)["train_users"])
    return distributions.compute_histogram(ages_df, "age").withColumnRenamed(
        "n", "n_users"
    )


AGE_HISTOGRAM_SQL = f"""
WITH {AGES_CTE},
stats AS (
    SELECT count(*) AS n, min(age) AS lo, max(age) AS hi, quantile_cont(age, 0.75) - quantile_cont(age, 0.25) AS iqr
    FROM ages HAVING count(*) > 0),
grid AS (
    SELECT n, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN 1 ELSE hi - lo END AS span,
           greatest(1, least(50, CASE WHEN lo = hi THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                                      ELSE ceil((hi - lo) / (2 * iqr / cbrt(n))) END))::INT AS bins
    FROM stats),
filled AS (SELECT least(floor((age - lo) * bins / span), bins - 1) AS bin, count(*) AS users FROM ages, grid GROUP BY 1)
SELECT bin::INT AS bin, lo + bin * span / bins AS low, lo + (bin + 1) * span / bins AS high,
       coalesce(users, 0) AS n_users, coalesce(users, 0) / (n * span / bins) AS density
FROM (SELECT *, unnest(range(bins)) AS bin FROM grid) LEFT JOIN filled USING (bin)"""


def age_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a kernel density estimate of training users' ages."""
    return distributions.estimate_kernel_density(
        users.get_chart_ages(Inputs(spark, sf_dir)["train_users"]), "age"
    )


AGE_DENSITY_SQL = f"""
WITH {AGES_CTE},
stats AS (
    SELECT min(age) AS lo, max(age) AS hi, stddev_samp(age) * pow(count(*), -0.2) AS bandwidth
    FROM ages HAVING min(age) < max(age)),
grid AS (
    SELECT point::INT AS point, lo - 3 * bandwidth + point * (hi - lo + 6 * bandwidth) / 99 AS x, bandwidth
    FROM (SELECT *, unnest(range(100)) AS point FROM stats)),
curve AS (
    SELECT point, x, bandwidth, avg(exp(-0.5 * pow((x - age) / bandwidth, 2))) / (bandwidth * sqrt(2 * pi())) AS y
    FROM grid, ages GROUP BY point, x, bandwidth)
SELECT point, x, CASE WHEN y < 1e-100 THEN 0 ELSE y END AS density, bandwidth FROM curve"""


def category_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare category frequencies between training and test users, flagging values unseen in training."""
    cleaned_df = clean_users(spark, sf_dir)
    return profiling.compute_category_shift(
        cleaned_df, users.get_categorical_columns(cleaned_df)
    )


CATEGORY_SHIFT_SQL = f"""
WITH {USERS_CTE}
SELECT *, n_train / (SELECT nullif(count(*), 0) FROM train_users) AS train_share,
       n_test / (SELECT nullif(count(*), 0) FROM test_users) AS test_share, n_train = 0 AS unseen
FROM (SELECT column_name, value, count(*) FILTER (cohort = 'train') AS n_train,
             count(*) FILTER (cohort = 'test') AS n_test
      FROM {unpivot_sql("users", CATEGORICAL_COLUMNS, "cohort,")} GROUP BY ALL)"""


def destinations_by_attribute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate each profiled attribute against the destination to show which attributes are predictive."""
    cleaned_df = users.clean_users(Inputs(spark, sf_dir)["train_users"])
    return profiling.count_destinations_by_attribute(
        cleaned_df, [*TEXT_ATTRIBUTES, "signup_flow"]
    )


DESTINATIONS_BY_ATTRIBUTE_SQL = f"""
WITH {USERS_CTE}
SELECT *, n_users / sum(n_users) OVER (PARTITION BY column_name, value) AS share,
       (SELECT avg((country_destination = country)::INT) FROM train_users) AS overall_share
FROM (SELECT column_name, value, country_destination AS country, count(*) AS n_users
      FROM {unpivot_sql("users", (*TEXT_ATTRIBUTES, "signup_flow"), "cohort, country_destination,")}
      WHERE cohort = 'train' GROUP BY ALL)"""


def session_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many users have no events and how many events have no matching user."""
    inputs = Inputs(spark, sf_dir)
    users_df = users.union_cohorts(inputs["train_users"], inputs["test_users"])
    return profiling.compute_session_coverage(users_df, inputs["sessions"])


SESSION_COVERAGE_SQL = """
WITH per_id AS (SELECT user_id AS id, count(*) AS n FROM sessions WHERE user_id IS NOT NULL GROUP BY 1)
SELECT segment, n_ids, n_active, coalesce(n, 0)::BIGINT AS n_events,
       coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM sessions) AS event_share
FROM (SELECT 'train' AS segment, count(*) AS n_ids, count(n) AS n_active, sum(n) AS n
      FROM train_users LEFT JOIN per_id USING (id)
      UNION ALL SELECT 'test', count(*), count(n), sum(n) FROM test_users LEFT JOIN per_id USING (id)
      UNION ALL SELECT 'unmatched', count(*), count(*), sum(n)
                FROM per_id ANTI JOIN train_users USING (id) ANTI JOIN test_users USING (id)
      UNION ALL SELECT 'anonymous', 0, 0, count(*) FROM sessions WHERE user_id IS NULL)"""
