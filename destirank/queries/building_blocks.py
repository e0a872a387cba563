"""Small single-operator queries that also serve as usage examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from destirank.functions import dates, ranking
from destirank.ml.validation import NdcgEvaluator
from destirank.operators import (
    aggregates,
    columns,
    distributions,
    encoding,
    events,
    joins,
    metrics,
    pivot,
    profiling,
)
from destirank.operators.users import AGE_LIMIT, clean_users
from destirank.queries.evaluation import GRADED_DCG_SQL
from destirank.queries.sql_fragments import (
    EVENTS_CTE,
    DISCOUNTED_GAIN,
    TOP_1_HIT,
    SCORES_CTE,
    TOTAL_SECONDS,
    USERS_CTE,
    YEAR,
    country_iso_sql,
    number_or_zero,
    unpivot_sql,
)
from destirank.schema import (
    ACCOUNT_DATE_PARTS,
    ACTIVITY_DATE_PARTS,
    DESTINATION,
    EVENT_COUNT,
    FAMILIES,
    SECONDS,
)
from destirank.sources.tables import Inputs


def project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the training users' booking date and rename the label column to `country` for reporting."""
    train = Inputs(spark, sf_dir)["train_users"]
    return columns.project(
        train, drop=["date_first_booking"], rename={DESTINATION: "country"}
    )


WITHOUT_BOOKING_DATE_SQL = "SELECT * EXCLUDE date_first_booking RENAME country_destination AS country FROM train_users"


def select_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the test users' non-date string columns, sorted by name."""
    test = Inputs(spark, sf_dir)["test_users"]
    return columns.select_by_type(
        test, StringType, exclude=["date_account_created", "date_first_booking"]
    )


TEXT_COLUMNS_SQL = """
SELECT affiliate_channel, first_affiliate_tracked, first_browser, first_device_type, gender, id, language, signup_app,
       signup_method
FROM test_users"""


def fill_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing values in the training users' acquisition columns with the unknown token."""
    train = Inputs(spark, sf_dir)["train_users"]
    return columns.fill_categorical(
        train.select("id", "affiliate_channel", "first_affiliate_tracked")
    )


ACQUISITION_SQL = f"""
WITH {USERS_CTE} SELECT id, affiliate_channel, first_affiliate_tracked FROM users WHERE cohort = 'train'"""


def fill_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace null and NaN with 0 in the training users' numeric columns."""
    return columns.fill_numeric(
        Inputs(spark, sf_dir)["train_users"].select("id", "age", "signup_flow")
    )


FILLED_NUMBERS_SQL = (
    f"WITH {USERS_CTE} SELECT id, age, signup_flow FROM users WHERE cohort = 'train'"
)


def cast_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast `age` to int and `signup_flow` to string for grouping in charts."""
    train = Inputs(spark, sf_dir)["train_users"].select("id", "age", "signup_flow")
    return columns.cast_columns(train, {"age": "int", "signup_flow": "string"})


CAST_COLUMNS_SQL = """
SELECT id, TRY_CAST(trunc(age) AS INT) AS age, signup_flow::VARCHAR AS signup_flow FROM train_users"""


def filter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return training users excluded from the age charts for implausible ages, mostly birth years entered as ages."""
    ages = Inputs(spark, sf_dir)["train_users"].select("id", "age")
    return ages.filter((F.col("age") >= AGE_LIMIT) & ~F.isnan("age"))


IMPLAUSIBLE_AGES_SQL = (
    "SELECT id, age FROM train_users WHERE age >= 100 AND NOT isnan(age)"
)


def date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the year, month and day of each training user's first booking, or nulls if there is none."""
    train = Inputs(spark, sf_dir)["train_users"]
    return train.select("id", *dates.date_parts("date_first_booking")).toDF(
        "id", "year", "month", "day"
    )


BOOKING_DATE_SQL = """
SELECT id, part[1]::INT AS year, part[2]::INT AS month, part[3]::INT AS day
FROM (SELECT id, CASE WHEN regexp_full_match(date_first_booking, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN string_split(date_first_booking, '-') END AS part FROM train_users)"""


def packed_timestamp_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the year, month and day of each test user's first activity as strings."""
    parts = dates.compact_timestamp_parts("timestamp_first_active")
    return (
        Inputs(spark, sf_dir)["test_users"]
        .select("id", *parts)
        .toDF("id", *ACTIVITY_DATE_PARTS)
    )


FIRST_ACTIVE_DAY_SQL = f"WITH {USERS_CTE} SELECT id, {', '.join(ACTIVITY_DATE_PARTS)} FROM users WHERE cohort = 'test'"


def union_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the raw training and test users; test users have a null destination."""
    inputs = Inputs(spark, sf_dir)
    return columns.union_all(inputs["train_users"], inputs["test_users"])


ALL_USERS_SQL = "FROM train_users UNION ALL BY NAME FROM test_users"


def null_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of missing values in each event column."""
    return profiling.null_ratio(Inputs(spark, sf_dir)["sessions"]).select(
        "column_name", "null_ratio"
    )


EVENT_NULL_RATIOS_SQL = " UNION ALL ".join(
    [
        "SELECT 'secs_elapsed' AS column_name,"
        " avg(coalesce(isnan(secs_elapsed), true)::INT) AS null_ratio FROM sessions",
        *(
            f"SELECT '{name}', avg(({name} IS NULL)::INT) FROM sessions"
            for name in ("user_id", *FAMILIES)
        ),
    ]
)


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each raw action type and device type."""
    return aggregates.value_counts(
        Inputs(spark, sf_dir)["sessions"], ["action_type", "device_type"]
    )


TYPES_AND_DEVICES_SQL = f"""
SELECT column_name, value, count(*) AS num FROM {unpivot_sql("sessions", ("action_type", "device_type"))}
WHERE value IS NOT NULL GROUP BY ALL"""


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of event durations, with equal-width bins derived from the data."""
    return distributions.compute_histogram(Inputs(spark, sf_dir)["sessions"], SECONDS)


def kernel_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the density of log10 event counts per id, which separates crawlers from human users."""
    log_counts = count_by_key(spark, sf_dir).select(
        F.log10(EVENT_COUNT).alias("activity")
    )
    return distributions.estimate_kernel_density(log_counts, "activity")


def distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training users' distinct signup years."""
    return Inputs(spark, sf_dir)["train_users"].select(dates.account_year()).distinct()


SIGNUP_YEARS_SQL = f"SELECT DISTINCT {YEAR} AS account_year FROM train_users"


def column_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest signup year, which is the start of the yearly report."""
    return Inputs(spark, sf_dir)["train_users"].agg(
        F.min(dates.account_year()).alias("start_year")
    )


START_YEAR_SQL = f"SELECT min({YEAR}) AS start_year FROM train_users"


def count_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bookings per signup year and marketing channel."""
    train = Inputs(spark, sf_dir)["train_users"].select("*", dates.account_year())
    return aggregates.count_by_period(
        train, "account_year", "affiliate_channel", key="date_first_booking"
    )


BOOKINGS_PER_YEAR_SQL = f"""
SELECT {YEAR} AS account_year, affiliate_channel, count(date_first_booking) AS counts FROM train_users GROUP BY ALL"""


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum elapsed seconds per id."""
    return aggregates.sum_by_key(
        events.fill_event_nulls(Inputs(spark, sf_dir)["sessions"]), "id", SECONDS
    )


SECONDS_PER_ID_SQL = f"WITH {EVENTS_CTE} SELECT id, {TOTAL_SECONDS} AS secs_elapsed FROM filled GROUP BY id"


def count_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per id."""
    return aggregates.count_by_key(
        events.fill_event_nulls(Inputs(spark, sf_dir)["sessions"]), "id", EVENT_COUNT
    )


EVENTS_PER_ID_SQL = (
    f"WITH {EVENTS_CTE} SELECT id, count(*) AS num_of_action FROM filled GROUP BY id"
)


def count_columns_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's non-missing values per device type, to find clients with incomplete logging."""
    return aggregates.count_columns_by_key(
        Inputs(spark, sf_dir)["sessions"], "device_type"
    )


NON_NULL_COUNTS_PER_DEVICE_SQL = """
SELECT device_type, count(user_id) AS user_id, count(action) AS action, count(action_type) AS action_type,
       count(action_detail) AS action_detail, count(*) FILTER (NOT isnan(secs_elapsed)) AS secs_elapsed
FROM sessions GROUP BY device_type"""


def pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per id and device type."""
    return aggregates.pair_counts(
        events.fill_event_nulls(Inputs(spark, sf_dir)["sessions"]), "id", "device_type"
    )


DEVICES_PER_ID_SQL = f"WITH {EVENTS_CTE} SELECT id, device_type, count(*) AS num FROM filled GROUP BY ALL"


def total_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event count, distinct id count and maximum events per id for each device type."""
    return aggregates.rollup_pair_counts(pair_counts(spark, sf_dir), "device_type")


DEVICE_TOTALS_SQL = f"""
SELECT device_type, sum(num)::BIGINT AS num, count(*) AS n_ids, max(num) AS max_per_id
FROM ({DEVICES_PER_ID_SQL}) GROUP BY device_type"""


def frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the frequent action types and device types."""
    return events.find_frequent_values(
        Inputs(spark, sf_dir)["sessions"], ["action_type", "device_type"]
    )


FREQUENT_TYPES_AND_DEVICES_SQL = f"""
WITH {EVENTS_CTE}
SELECT family, value, count(*) AS num FROM event_values WHERE family IN ('action_type', 'device_type')
GROUP BY family, value HAVING count(*) > 100000 OR count(*) * 100 > (SELECT count(*) FROM sessions)"""


def pivot_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot events to one row per id and one count column per device type."""
    return pivot.pivot_counts(Inputs(spark, sf_dir)["sessions"], "device_type")


def pivot_frequent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot events to one count column per frequent action, for ids with at least one such action."""
    return pivot.pivot_frequent(Inputs(spark, sf_dir)["sessions"], "action")


def merge_feature_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join total seconds and event counts on id."""
    return joins.merge_feature_blocks(
        [sum_by_key(spark, sf_dir), count_by_key(spark, sf_dir)]
    )


MERGED_TOTALS_SQL = (
    f"FROM ({SECONDS_PER_ID_SQL}) LEFT JOIN ({EVENTS_PER_ID_SQL}) USING (id)"
)


def stack_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot each id's total seconds and event count into rows."""
    totals = events.compute_activity_totals(Inputs(spark, sf_dir)["sessions"]).select(
        "id", SECONDS, EVENT_COUNT
    )
    return aggregates.unpivot_counts(totals, ["id"])


STACKED_TOTALS_SQL = f"WITH {EVENTS_CTE} SELECT id, value AS column_name, amount AS num FROM counts WHERE family = 'total'"


def attach_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join event counts to the test users, defaulting to 0 for users with no events."""
    inputs = Inputs(spark, sf_dir)
    counts = aggregates.count_by_key(
        events.fill_event_nulls(inputs["sessions"], fill_ids=False), "id", EVENT_COUNT
    )
    return joins.attach_features(inputs["test_users"].select("id"), counts)


TEST_USER_ACTIVITY_SQL = """
SELECT id, count(user_id) AS num_of_action FROM test_users LEFT JOIN sessions ON user_id = id GROUP BY id"""


def keep_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter events to users who made a booking."""
    inputs = Inputs(spark, sf_dir)
    booker_ids = (
        inputs["train_users"]
        .filter(F.col("date_first_booking").isNotNull())
        .select("id")
    )
    return joins.filter_by_values(inputs["sessions"], "user_id", booker_ids)


BOOKERS_EVENTS_SQL = "FROM sessions WHERE user_id IN (SELECT id FROM train_users WHERE date_first_booking IS NOT NULL)"


def exclude_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per action detail, excluding the two missing-value tokens."""
    totals = events.compute_value_totals(
        Inputs(spark, sf_dir)["sessions"], ["action_detail"]
    )
    return joins.exclude_values(totals, "value", events.MISSING_DETAIL_TOKENS).drop(
        "family"
    )


KNOWN_DETAIL_COUNTS_SQL = """
SELECT action_detail AS value, count(*) AS num FROM sessions
WHERE action_detail NOT IN ('NULL', '-unknown-') GROUP BY 1"""


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each training user's unscaled numeric columns into a feature array."""
    users = columns.fill_numeric(clean_users(Inputs(spark, sf_dir)["train_users"]))
    return columns.assemble_features(
        users, ["age", "signup_flow", *ACCOUNT_DATE_PARTS]
    ).select("id", "features")


NUMERIC_PROFILE_SQL = f"""
WITH {USERS_CTE}
SELECT id, [coalesce(x, 0) FOR x IN [age, signup_flow, account_year, account_month, account_day]] AS features
FROM users WHERE cohort = 'train'"""


def slice_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select age and signup year from the numeric feature array."""
    return columns.slice_features(assemble_features(spark, sf_dir), [0, 2])


AGE_AND_YEAR_SQL = (
    f"SELECT id, [features[1], features[3]] AS features FROM ({NUMERIC_PROFILE_SQL})"
)


def standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize each test user's age using the training mean and standard deviation."""
    inputs = Inputs(spark, sf_dir)
    train, test = (
        columns.fill_numeric(inputs[name].select("id", "age"))
        for name in ("train_users", "test_users")
    )
    return encoding.standardize(test, ["age"], train)


STANDARDIZED_AGE_SQL = f"""
WITH ages AS (SELECT {number_or_zero("age")} AS x FROM train_users)
SELECT id, ({number_or_zero("age")} - (SELECT avg(x) FROM ages))
           / (SELECT CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END FROM ages) AS age
FROM test_users"""


def top_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top-ranked class for each stored model and id."""
    scores = Inputs(spark, sf_dir)["class_scores"]
    return scores.select(
        "model", "id", ranking.top_label("probability").alias("class_code")
    )


TOP_CLASS_SQL = (
    f"WITH {SCORES_CTE} SELECT model, id, class_code FROM class_ranks WHERE rank = 1"
)


def decode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top-ranked destination for each stored model and id."""
    return joins.decode_label(
        top_label(spark, sf_dir), "class_code", Inputs(spark, sf_dir)["class_names"]
    )


TOP_DESTINATION_SQL = f"WITH {SCORES_CTE} SELECT model, id, class_code::INT AS class_code, country FROM best"


def lookup_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the three-letter country code of the top-ranked destination for each stored model and id."""
    df = joins.lookup_country_code(
        decode_label(spark, sf_dir), "country", Inputs(spark, sf_dir)["countries"]
    )
    return df.select("model", "id", "country_iso")


TOP_COUNTRY_CODE_SQL = f"WITH {SCORES_CTE} SELECT model, id, {country_iso_sql('country')} AS country_iso FROM best"


def top_k_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five classes and their probabilities for each stored model and id."""
    ranked = metrics.top_k_labels(Inputs(spark, sf_dir)["class_scores"])
    return ranked.select("model", "id", "rank", "class_code", "probability")


TOP_K_CLASSES_SQL = f"""
WITH {SCORES_CTE} SELECT model, id, rank::INT AS rank, class_code, score AS probability FROM class_ranks WHERE rank <= 5"""


def dcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean DCG@5 of each user's graded lists."""
    judged_lists = Inputs(spark, sf_dir)["judged_lists"]
    return judged_lists.groupBy("user_id").agg(
        F.avg(ranking.dcg("relevance", "scores")).alias("mean_dcg")
    )


DCG_PER_USER_SQL = f"""
SELECT user_id, avg(dcg) AS mean_dcg FROM ({GRADED_DCG_SQL}) JOIN judged_lists USING (list_id) GROUP BY user_id"""


def ndcg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NDCG@5 per stored model and fold."""
    return metrics.compute_ranking_metrics(
        Inputs(spark, sf_dir)["class_scores"], ["model", "fold"]
    ).drop("accuracy")


NDCG_PER_FOLD_SQL = f"""
WITH {SCORES_CTE} SELECT model, fold, count(*) AS n_users, avg({DISCOUNTED_GAIN}) AS ndcg FROM true_ranks GROUP BY ALL"""


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy per stored model and true class."""
    return metrics.compute_ranking_metrics(
        Inputs(spark, sf_dir)["class_scores"], ["model", "label"]
    ).drop("ndcg")


ACCURACY_PER_CLASS_SQL = f"""
WITH {SCORES_CTE} SELECT model, label, count(*) AS n_users, avg({TOP_1_HIT}) AS accuracy FROM true_ranks GROUP BY ALL"""


def ndcg_evaluator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NDCG@5 per stored model using the evaluator for Spark ML tuning."""
    return NdcgEvaluator().evaluate_groups(
        Inputs(spark, sf_dir)["class_scores"], ["model"]
    )


NDCG_PER_MODEL_SQL = f"WITH {SCORES_CTE} SELECT model, avg({DISCOUNTED_GAIN}) AS ndcg FROM true_ranks GROUP BY model"
