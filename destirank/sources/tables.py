"""Locate, read, validate and write the input and output tables of jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from destirank.runtime import files
from destirank.runtime.session import map_concurrently
from destirank.schema import CSV_LINES, TABLES
from destirank.sources.csv_files import scan_csv
from destirank.sources.deliveries import read_lines


class MissingInputError(ValueError):
    """Raised when a required input or column is missing."""


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Detect CSV from the path's extensions or, for a plain folder, from those of a data file inside it."""
    suffixes = PurePosixPath(path).suffixes
    if not {".csv", ".parquet"}.intersection(suffixes):
        suffixes = PurePosixPath(files.find_first_data_file(spark, path) or "").suffixes
    return ".csv" in suffixes


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, or CSV with a header, and require every column in `schema`. Extra columns are kept.

    If `schema` is `CSV_LINES`, CSV files are read as numbered lines and left unparsed.
    """
    if not _is_csv(spark, path):
        df = spark.read.parquet(path)
    elif schema == CSV_LINES:
        df = read_lines(spark, path)
    else:
        df = scan_csv(spark, path, schema)
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise MissingInputError(
            f"{path} lacks the required columns: {', '.join(missing_columns)}"
        )
    return df


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def get_or_create_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, building it if no run has completed it. Use for state that must survive restarts."""
    if not files.exists(spark, f"{path}/_complete"):
        write_table(build(), path)
        files.write_text(spark, f"{path}/_complete")
    return spark.read.parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to `<folder>/<name>`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, stored_dfs, strict=True))


@dataclass(frozen=True)
class Inputs:
    """A job's input tables, read from `<folder>/<name>.parquet` unless `locations` overrides the path.

    >>> inputs = Inputs(spark, "s3a://lake/travel", {"sessions": "s3a://drop/sessions.csv"})
    >>> inputs["train_users"].count()
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise MissingInputError(f"No location was given for the input {name}.")
        return f"{self.folder}/{name}.parquet"

    def signature(self, name: str) -> list:
        """Return a fingerprint that changes when the input is replaced. Also validates its required columns."""
        path = self.location(name)
        return [
            path,
            self[name].schema.simpleString(),
            *files.signature(self.spark, path),
        ]

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), TABLES[name])
