"""Feature catalogue and scaling statistics, computed as a DataFrame to support vocabularies of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal, fill_null
from destirank.operators.aggregates import unpivot_values
from destirank.operators.columns import union_all
from destirank.operators.events import compute_event_counts
from destirank.operators.ordering import with_row_index
from destirank.operators.users import (
    get_categorical_columns,
    clean_users,
    get_numeric_columns,
)
from destirank.runtime.bounded import create_small_table
from destirank.runtime.scratch import materialize
from destirank.schema import ACCOUNT_DATE_PARTS, EVENT_COUNT, FAMILIES, SECONDS, TOTAL


def compute_scaler_statistics(train: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute (position, column_name, value, mean, divisor, constant) per feature over the training users.

    Aggregates only the entries present in the sparse data, then adjusts the statistics for implicit zeros.
    """
    cleaned = clean_users(train)
    n_users = max(train.count(), 1)
    numeric_columns = [*get_numeric_columns(cleaned), *ACCOUNT_DATE_PARTS]
    categorical_columns = sorted(get_categorical_columns(cleaned))
    required_features = [(name,) for name in (*numeric_columns, SECONDS, EVENT_COUNT)]
    is_total = F.col("family") == TOTAL
    counts = compute_event_counts(sessions, fill_ids=False).join(
        train.select("id", F.lit(1.0).alias("once")), "id", "left"
    )
    feature_values = union_all(
        cleaned.select(
            *[F.zeroifnull(name).cast("double").alias(name) for name in numeric_columns]
        ).unpivot([], None, "column_name", "amount"),
        unpivot_values(cleaned, categorical_columns)
        .dropna()
        .withColumn("amount", F.lit(1.0)),
        counts.select(
            F.when(is_total, F.col("value"))
            .otherwise(F.col("family"))
            .alias("column_name"),
            F.when(~is_total, F.col("value")).alias("value"),
            (F.col("amount") * F.col("once")).alias("amount"),
        ),
        create_small_table(train.sparkSession, required_features, "column_name string"),
    )

    density = F.count("amount") / n_users
    mean = fill_null(F.avg("amount"), 0.0)
    min_value = fill_null(F.min("amount"), 0.0)
    is_constant = (min_value == fill_null(F.max("amount"), 0.0)) & (
        (density == 1) | (min_value == 0)
    )
    stddev = F.sqrt(
        density * F.var_pop("amount") + density * (1 - density) * mean * mean
    )
    column_order = array_literal(
        [*numeric_columns, *categorical_columns, SECONDS, EVENT_COUNT, *FAMILIES],
        "string",
    )
    stats = feature_values.groupBy("column_name", "value").agg(
        F.when(is_constant, min_value).otherwise(density * mean).alias("mean"),
        F.when(is_constant, 1.0).otherwise(stddev).alias("divisor"),
        is_constant.alias("constant"),
        F.array_position(column_order, F.col("column_name")).alias("block"),
    )
    indexed = with_row_index(materialize(stats), "position", ["block", "value"])
    return indexed.select(F.col("position").cast("int"), *stats.columns[:-1])
