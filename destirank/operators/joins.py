"""Many-to-one joins that never duplicate rows."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import fill_null
from destirank.operators.columns import fill_numeric
from destirank.runtime.bounded import broadcast_if_small, is_broadcastable
from destirank.schema import OTHER

MAX_HOT_KEYS = 1_000
_MIN_HOT_KEY_ROWS = 100


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` with a `lookup` table of any size that has one row per join key.

    Lookup rows for up to `MAX_HOT_KEYS` of the most frequent keys are broadcast, so rows with those keys are not
    shuffled. No shuffled key accounts for more than 1 / `MAX_HOT_KEYS` of the rows.
    """
    key_hash = F.xxhash64(*[F.col(name).cast(df.schema[name].dataType) for name in on])
    key_counts = (
        df.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") >= _MIN_HOT_KEY_ROWS)
    )
    hot_keys = [
        row.key
        for row in key_counts.orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
    if not hot_keys:
        return df.join(lookup, list(on), how)
    is_hot_key = key_hash.isin(hot_keys)
    hot_joined_df = df.filter(is_hot_key).join(
        broadcast_if_small(lookup.filter(is_hot_key)), list(on), how
    )
    return hot_joined_df.unionByName(df.filter(~is_hot_key).join(lookup, list(on), how))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a `lookup` table with one row per key, using a broadcast join if it is small and `skew_join` otherwise."""
    return (
        df.join(F.broadcast(lookup), list(on), how)
        if is_broadcastable(lookup)
        else skew_join(df, lookup, on, how)
    )


def merge_feature_blocks(
    blocks: Sequence[DataFrame], join_key: str = "id"
) -> DataFrame:
    """Left join feature blocks that each have one row per key. The first block determines the output keys."""
    return reduce(lambda merged, block: merged.join(block, join_key, "left"), blocks)


def attach_features(
    entities: DataFrame, features: DataFrame, join_key: str = "id"
) -> DataFrame:
    """Left join features onto entities, filling missing features with zeros. Unmatched feature rows are dropped."""
    return fill_numeric(
        entities.join(features, join_key, "left"),
        [name for name in features.columns if name != join_key],
    )


def filter_by_values(
    df: DataFrame, col_name: str, allowed_values: DataFrame
) -> DataFrame:
    """Keep rows where `col_name` is in `allowed_values`, a single-column DataFrame."""
    return join_lookup(
        df, allowed_values.toDF(col_name), [col_name], "left_semi"
    ).select(*df.columns)


def exclude_values(
    df: DataFrame, col_name: str, excluded_values: Collection[str]
) -> DataFrame:
    """Drop rows where `col_name` is in `excluded_values`. Values that never occur are ignored."""
    return df.filter(fill_null(~F.col(col_name).isin(*excluded_values), True))


def lookup_country_code(
    df: DataFrame, code_col: str, countries: DataFrame, default: str = OTHER
) -> DataFrame:
    """Add `country_iso` and `entry_no` for the two-letter code in `code_col`.

    Matching is case-insensitive. Duplicate codes resolve to the lowest `entry_no`, and unmatched codes get `default`.
    """
    deduplicated_countries = countries.groupBy(F.lower("alpha_2").alias("_code")).agg(
        F.min_by("alpha_3", "entry_no").alias("country_iso"),
        F.min("entry_no").alias("entry_no"),
    )
    joined_df = df.join(
        broadcast_if_small(deduplicated_countries),
        F.lower(code_col) == F.col("_code"),
        "left",
    )
    return joined_df.drop("_code").withColumn(
        "country_iso", fill_null("country_iso", default)
    )


def decode_label(
    df: DataFrame, code_col: str, class_names: DataFrame, output: str = "country"
) -> DataFrame:
    """Add the class name for `code_col` from a (class_code, country) dictionary, or null if there is no match."""
    lookup = class_names.select(
        F.col("class_code").alias("_code"), F.col("country").alias(output)
    )
    return df.join(
        broadcast_if_small(lookup), F.col(code_col) == F.col("_code"), "left"
    ).drop("_code")
