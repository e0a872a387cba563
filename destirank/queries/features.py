"""Queries for feature encoding, scaling, selection and dataset splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.operators import encoding, scaling, splits
from destirank.operators.users import get_categorical_columns
from destirank.plans import features
from destirank.queries.profiling import clean_users
from destirank.queries.sql_fragments import (
    CATEGORICAL_COLUMNS,
    IN_HOLDOUT,
    IN_SAMPLE,
    MATRIX_CTE,
    USERS_CTE,
    unpivot_sql,
)
from destirank.runtime.scratch import new_output_location
from destirank.schema import ACTIVITY_DATE_PARTS, DESTINATION, TEXT_ATTRIBUTES
from destirank.sources.tables import Inputs


def encode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode each training user's destination in sorted order, then decode it with the saved dictionary."""
    return features.write_label_dictionary(
        Inputs(spark, sf_dir), new_output_location(spark, "labels")
    )


LABEL_CODES_SQL = """
SELECT id, (dense_rank() OVER (ORDER BY country_destination) - 1)::INT AS label, country_destination AS decoded
FROM train_users"""


def one_hot_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's active one-hot indices, using a vocabulary fitted on the training users."""
    users_df = clean_users(spark, sf_dir)
    columns = get_categorical_columns(users_df)
    vocabulary_df = encoding.build_one_hot_vocabulary(
        users_df.filter(F.col("cohort") == "train"), columns
    )
    width = F.lit(vocabulary_df.count()).alias("width")
    return encoding.one_hot_encode(users_df, columns, vocabulary_df).select(
        "cohort", "id", width, "ones"
    )


ONE_HOT_SQL = f"""
WITH {USERS_CTE}, pairs AS {unpivot_sql("users", CATEGORICAL_COLUMNS, "cohort, id,")},
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY column_name, value) - 1)::INT AS code
    FROM (SELECT DISTINCT column_name, value FROM pairs WHERE cohort = 'train'))
SELECT cohort, id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS ones
FROM pairs LEFT JOIN vocabulary USING (column_name, value) GROUP BY cohort, id"""


def ordinal_encode_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode each categorical column. Unseen values get the code of the unknown token."""
    columns = [*TEXT_ATTRIBUTES, *ACTIVITY_DATE_PARTS]
    users_df = clean_users(spark, sf_dir).select("cohort", "id", *columns)
    dictionary_df = encoding.build_ordinal_dictionary(
        users_df.filter(F.col("cohort") == "train"), columns
    )
    return encoding.ordinal_encode(users_df, columns, dictionary_df)


ORDINAL_CODES_SQL = f"""
WITH {USERS_CTE}, pairs AS {unpivot_sql("users", CATEGORICAL_COLUMNS, "cohort, id,")},
codes AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
    FROM (SELECT column_name, value FROM pairs WHERE cohort = 'train'
          UNION SELECT column_name, '-unknown-' FROM pairs)),
coded AS (
    SELECT cohort, id, column_name, coalesce(code, fallback) AS code
    FROM pairs LEFT JOIN codes USING (column_name, value)
    JOIN (SELECT column_name, code AS fallback FROM codes WHERE value = '-unknown-') USING (column_name))
SELECT cohort, id, {", ".join(f"min(code) FILTER (column_name = '{name}') AS {name}" for name in CATEGORICAL_COLUMNS)}
FROM coded GROUP BY cohort, id"""


def prepare_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the scaled feature matrix for all users, with id, label and signup year."""
    return features.write_features(
        Inputs(spark, sf_dir), new_output_location(spark, "features")
    )


FEATURE_MATRIX_SQL = (
    f"WITH {MATRIX_CTE} SELECT cohort, id, label, account_year, features FROM matrix"
)


def scaler_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source column, category value, mean and scaling divisor for each feature index."""
    inputs = Inputs(spark, sf_dir)
    return scaling.compute_scaler_statistics(inputs["train_users"], inputs["sessions"])


SCALER_STATISTICS_SQL = f"""
WITH {MATRIX_CTE}
SELECT position, column_name, value, coalesce(mean, 0) AS mean, coalesce(divisor, 1) AS divisor,
       coalesce(constant, true) AS constant
FROM positions LEFT JOIN scaling USING (position)"""


def select_features_l1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an L1-regularized linear classifier per destination and return the weights and selected features."""
    return features.write_selection(
        Inputs(spark, sf_dir), new_output_location(spark, "selection")
    )


def selected_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature matrix for all users, keeping only the selected features."""
    return features.write_selected_features(
        Inputs(spark, sf_dir), new_output_location(spark, "selected-features")
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each training user's membership in the holdout set and the validation sample."""
    return splits.holdout_split(Inputs(spark, sf_dir)["train_users"].select("id"))


HOLDOUT_SPLIT_SQL = (
    f"SELECT id, {IN_HOLDOUT} AS in_holdout, {IN_SAMPLE} AS in_sample FROM train_users"
)


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign training users to 10 folds, stratified by destination."""
    train_df = Inputs(spark, sf_dir)["train_users"].withColumnRenamed(
        DESTINATION, "country"
    )
    return splits.stratified_folds(train_df, "country")


STRATIFIED_FOLDS_SQL = """
SELECT id, country_destination AS country,
       ((row_number() OVER (ORDER BY country_destination, id) - 1) % 10)::INT AS fold
FROM train_users"""
