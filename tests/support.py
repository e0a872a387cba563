"""Helpers for comparing results against DuckDB and building small input tables."""

import csv
import io
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from destirank.runtime.arrays import to_lists
from destirank.runtime.session import map_concurrently
from destirank.schema import TABLES


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values before floats, so that rounding errors cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    columns, rows = run_sql(sql, folder)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def check_concurrently[T](
    spark: SparkSession, check: Callable[[T], None], cases: Iterable[T]
) -> None:
    """Run `check` on all cases concurrently, since stage scheduling overhead dominates jobs on tiny tables."""

    def run_case(case: T) -> None:
        try:
            check(case)
        except Exception as error:
            error.add_note(f"in the case {case}")
            raise

    map_concurrently(spark, run_case, cases)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    """Read each CSV file in `folder` without Spark and return its rows, header first."""
    return [
        list(csv.reader(io.StringIO(file.read_text("utf-8"))))
        for file in sorted(folder.glob("*.csv"))
    ]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write input tables as Parquet from tuples or dictionaries. Missing dictionary keys become nulls."""
    for name, rows in tables.items():
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(TABLES[name].names, row, strict=True))
            )
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLES[name])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def make_points_table(
    spark: SparkSession, points: np.ndarray, labels=None, folds=None
) -> DataFrame:
    """Create an (id, fold, label, features) DataFrame with zero-padded ids that sort in input order."""
    zeros = np.zeros(len(points))
    columns = {
        "id": [f"{index:06d}" for index in range(len(points))],
        "fold": np.asarray(zeros if folds is None else folds, np.int32),
        "label": np.asarray(zeros if labels is None else labels, np.int32),
        "features": to_lists(np.asarray(points, float)),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_column_by_id(df: DataFrame, column: str) -> np.ndarray:
    return np.array([row[column] for row in sorted(df.select("id", column).collect())])


def make_clustered_points(
    n: int, n_features: int = 6, n_classes: int = 3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate overlapping, imbalanced classes. Class c is shifted along feature c; the other features are noise."""
    rng = np.random.default_rng(seed)
    labels = np.minimum(rng.geometric(0.45, n) - 1, n_classes - 1)
    points = rng.normal(size=(n, n_features))
    points[np.arange(n), labels] += 2.5
    return points, labels
