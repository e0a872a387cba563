"""Categorical encoding, with dictionaries fitted on training data only.

A dictionary is a lookup table indexed in code point order. A column's entries are broadcast if they are small
enough. Otherwise only its hot keys are broadcast, so high-cardinality and skewed columns are both supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.operators.aggregates import unpivot_values
from destirank.operators.joins import join_lookup
from destirank.operators.ordering import with_row_index
from destirank.runtime.bounded import (
    get_broadcast_limit,
    estimate_row_bytes,
    create_small_table,
)
from destirank.runtime.scratch import materialize
from destirank.schema import UNKNOWN


def build_label_dictionary(train: DataFrame, label_col: str) -> DataFrame:
    """Return (class_code, country) for the distinct labels in `label_col`, indexed from 0."""
    labels = train.select(F.col(label_col).alias("country")).distinct()
    return with_row_index(labels, "class_code", ["country"]).select(
        "class_code", "country"
    )


def encode_label(df: DataFrame, label_col: str, dictionary: DataFrame) -> DataFrame:
    """Add `label`, the class code for `label_col`, or null if the value is not in the dictionary."""
    codes = dictionary.select(
        F.col("country").alias(label_col),
        F.col("class_code").cast("int").alias("label"),
    )
    return join_lookup(df, codes, [label_col])


def _dictionary_key(col_name: Column, value: Column | str) -> Column:
    return F.concat(col_name, F.lit("\x00"), value).alias("_key")


def replace_with_codes(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Encode `columns` using a (column_name, value, code) dictionary. Unmatched values become null."""
    bytes_by_column = dict(
        dictionary.select("column_name", estimate_row_bytes())
        .groupBy("column_name")
        .sum()
        .collect()
    )
    per_column_limit = get_broadcast_limit(df.sparkSession) / max(len(columns), 1)
    broadcast_cols = [
        name for name in columns if bytes_by_column.get(name, 0) <= per_column_limit
    ]

    def build_lookup(names: Sequence[str]) -> DataFrame:
        entries = dictionary.filter(F.col("column_name").isin(list(names)))
        return entries.select(
            _dictionary_key(F.col("column_name"), "value"),
            F.col("code").cast("int").alias("_code"),
        )

    # The join key combines column name and value, so all columns with small dictionaries reuse one broadcast.
    broadcast_lookup = F.broadcast(build_lookup(broadcast_cols))
    for name in columns:
        keyed_df = df.select("*", _dictionary_key(F.lit(name), name))
        if name in broadcast_cols:
            joined_df = keyed_df.join(broadcast_lookup, "_key", "left")
        else:
            joined_df = join_lookup(
                materialize(keyed_df), build_lookup([name]), ["_key"]
            )
        df = joined_df.withColumn(name, F.col("_code")).drop("_key", "_code")
    return df


def build_one_hot_vocabulary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, value, code) for each distinct value in `train`, indexed by column name and then value."""
    return materialize(
        with_row_index(
            unpivot_values(train, columns).distinct(), "code", ["column_name", "value"]
        )
    )


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Replace `columns` with `ones`, the sorted indices of the active one-hot features. Unseen values are ignored."""
    encoded_df = replace_with_codes(df, columns, vocabulary)
    return encoded_df.withColumn(
        "ones", F.array_compact(F.array(*sorted(columns)))
    ).drop(*columns)


def build_ordinal_dictionary(
    train: DataFrame, columns: Sequence[str], unknown_token: str = UNKNOWN
) -> DataFrame:
    """Return (column_name, value, code), indexed within each column. `unknown_token` is always included."""
    unknown_entries = create_small_table(
        train.sparkSession,
        [(name, unknown_token) for name in columns],
        "column_name string, value string",
    )
    values = unpivot_values(train, columns).unionByName(unknown_entries).distinct()
    return materialize(
        with_row_index(values, "code", ["value"], partition_by=["column_name"])
    )


def ordinal_encode(
    df: DataFrame,
    columns: Sequence[str],
    dictionary: DataFrame,
    unknown_token: str = UNKNOWN,
) -> DataFrame:
    """Replace each of `columns` with its integer code. Unseen values get the code of `unknown_token`."""
    fallback_codes = dict(
        dictionary.filter(F.col("value") == unknown_token)
        .select("column_name", "code")
        .collect()
    )
    return replace_with_codes(df, columns, dictionary).fillna(
        {name: fallback_codes[name] for name in columns}
    )


def standardize(df: DataFrame, columns: Sequence[str], train: DataFrame) -> DataFrame:
    """Centre and scale numeric columns by their mean and population standard deviation in `train`.

    A column that is constant in `train` is only centred.
    """
    train_stats = train.agg(
        *[
            F.struct(
                F.avg(name),
                F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(1.0),
            )
            for name in columns
        ]
    ).first()
    scaled_cols = {
        name: (F.col(name) - mean) / scale
        for name, (mean, scale) in zip(columns, train_stats, strict=True)
    }
    return df.withColumns(scaled_cols)
