"""Column selection, null filling and type casting."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from destirank.functions.columns import quoted_col, array_literal
from destirank.schema import UNKNOWN


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns in a single projection. All columns are kept by default."""
    selected_cols = [name for name in keep or df.columns if name not in drop]
    return df.select(
        *[
            quoted_col(name).alias((rename or {}).get(name, name))
            for name in selected_cols
        ]
    )


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of the given type, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def select_by_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns of the given type, sorted by name."""
    return df.select(*map(quoted_col, sorted(columns_of_type(df, data_type, exclude))))


def fill_categorical(
    df: DataFrame, columns: Sequence[str] | None = None, token: str = UNKNOWN
) -> DataFrame:
    """Replace nulls with `token` in the given string columns (default: all)."""
    return df.fillna(token, columns and list(columns))


def fill_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, value: float = 0
) -> DataFrame:
    """Replace nulls and NaNs with `value` in the given numeric columns (default: all)."""
    return df.fillna(value, columns and list(columns))


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integer casts truncate toward zero; invalid or overflowing values become null."""
    return df.withColumns(
        {
            name: quoted_col(name).try_cast(data_type)
            for name, data_type in dtypes.items()
        }
    )


def assemble_features(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Concatenate numeric scalar and array columns into a single array of doubles."""
    dtypes = dict(df.dtypes)
    arrays = [
        (
            quoted_col(name)
            if dtypes[name].startswith("array")
            else F.array(quoted_col(name))
        )
        for name in columns
    ]
    return df.withColumn(
        output, F.concat(*[array.cast("array<double>") for array in arrays])
    )


def slice_features(
    df: DataFrame, indices: Sequence[int], features_col: str = "features"
) -> DataFrame:
    """Keep only the elements of an array column at the given zero-based indices."""
    index_array = array_literal(indices, "int")
    return df.withColumn(
        features_col, F.transform(index_array, lambda index: F.get(features_col, index))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
