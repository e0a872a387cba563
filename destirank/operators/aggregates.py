"""Counts and sums per key. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col, is_missing
from destirank.functions.numbers import truncated_sum


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, the source column name and its `value` as a string."""
    dtypes = dict(df.dtypes)
    string_df = df.withColumns(
        {
            col: quoted_col(col).cast("string")
            for col in columns
            if dtypes[col] != "string"
        }
    )
    return string_df.unpivot(
        list(keep), [quoted_col(col) for col in columns], name, "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Count the non-null values of all `columns` in one pass, returning (column_name, value, num)."""
    values = unpivot_values(df, columns, name=name).filter(F.col("value").isNotNull())
    return values.groupBy(name, "value").agg(F.count("*").alias("num"))


def sum_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the exact sum of a double column per key, truncated toward zero."""
    return df.groupBy(key).agg(truncated_sum(name).alias(name))


def count_by_key(df: DataFrame, key: str, output_col: str = "num") -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def count_columns_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the non-missing values in each non-key column, grouped by `key`."""
    value_fields = [field for field in df.schema if field.name != key]
    return df.groupBy(key).agg(
        *[F.count_if(~is_missing(field)).alias(field.name) for field in value_fields]
    )


def pair_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count `num` for each distinct combination of `keys`."""
    return df.groupBy(*keys).agg(F.count("*").alias("num"))


def rollup_pair_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up per-id counts by `keys`, returning the total, the number of ids and the maximum count per id."""
    return counts_df.groupBy(*keys).agg(
        F.sum("num").alias("num"),
        F.count("*").alias("n_ids"),
        F.max("num").alias("max_per_id"),
    )


def unpivot_counts(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the count columns of a wide table into (keys, column_name, num) rows, dropping null counts."""
    return wide_df.unpivot(list(keys), None, "column_name", "num").filter(
        F.col("num").isNotNull()
    )


def count_by_period(
    df: DataFrame, period_col: str, name: str, key: str = "id"
) -> DataFrame:
    """Return `counts` of non-null keys per period and value, including duplicate keys."""
    return df.groupBy(period_col, name).agg(F.count(key).alias("counts"))
