"""Read and write CSV files with a header, using declared or inferred column types."""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from destirank.functions.columns import quoted_col
from destirank.functions.csv_fields import MISSING_TOKENS, parse_field

_INFERRED_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that validates each file's header and fails fast on malformed lines."""
    return spark.read.format("csv").options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that overwrites existing output and preserves leading and trailing whitespace."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Count the missing, integer, decimal and text values in each string column and infer its type.

    An all-null column is inferred as double, so that it is later zero-filled rather than encoded.
    """

    def profile_column(position: int, name: str) -> Column:
        column = quoted_col(name)
        integer_count = F.count(parse_field(column, LongType()))
        numeric_count = F.count(parse_field(column, DoubleType()))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            (F.count("*") - F.count(column)).alias("n_missing"),
            integer_count.alias("n_integer"),
            (numeric_count - integer_count).alias("n_decimal"),
            (F.count(column) - numeric_count).alias("n_text"),
        )

    counts_df = df.agg(
        F.array(*[profile_column(*entry) for entry in enumerate(df.columns)]).alias(
            "columns"
        )
    )
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when((F.col("n_integer") > 0) & (F.col("n_decimal") == 0), "bigint")
        .otherwise("double")
    )
    return counts_df.select(F.inline("columns")).withColumn(
        "inferred_type", inferred_type
    )


def _parse_or_raise(name: str, data_type: DataType) -> Column:
    column = quoted_col(name)
    error_message = F.concat(
        F.lit(f"Column {name} expects {data_type.simpleString()} but holds: "), column
    )
    return F.when(
        column.isNotNull(),
        F.coalesce(parse_field(column, data_type), F.raise_error(error_message)),
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, taking column names from the header.

    Missing-value tokens become null. Columns in `schema` are parsed as their declared type, and an invalid
    value fails the job. Other column types are inferred from all values, which requires an extra scan.
    `multi_line` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    raw_df = csv_reader(spark).load(path, multiLine=multi_line)
    cleaned_df = raw_df.replace(list(missing_tokens), None)
    types = {
        field.name: field.dataType
        for field in schema or []
        if field.name in raw_df.columns
    }
    undeclared_columns = [
        quoted_col(name) for name in raw_df.columns if name not in types
    ]
    if undeclared_columns:
        for profile in infer_types(cleaned_df.select(*undeclared_columns)).collect():
            types[profile.column_name] = _INFERRED_TYPES[profile.inferred_type]
    return cleaned_df.withColumns(
        {
            name: _parse_or_raise(name, data_type)
            for name, data_type in types.items()
            if data_type != StringType()
        }
    )
