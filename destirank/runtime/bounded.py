"""Size-checked helpers for moving small datasets between the driver and executors."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES_KEY = "spark.destirank.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_MODEL_ROWS_KEY = "spark.destirank.maxModelRows"
MAX_MODEL_ROWS = 1_000_000


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit on a single node, such as a column list, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising an error rather than truncating if it has more than `limit` rows."""
    # Sorting before the limit scans all partitions in one job; a bare limit would scan them over several jobs.
    rows = df.orderBy(df.columns[0]).limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"Found more than {limit:,} {description}.")
    return rows


def collect_model_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect model data, such as features or classes, sorted by the first column and subject to the row limit."""
    limit = int(df.sparkSession.conf.get(MAX_MODEL_ROWS_KEY, str(MAX_MODEL_ROWS)))
    return collect_bounded(
        df, limit, f"{description}; {MAX_MODEL_ROWS_KEY} sets that limit"
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES)))


def estimate_row_bytes() -> Column:
    """Estimate a row's size from its JSON byte length, which is close to or above its broadcast size."""
    return F.octet_length(F.to_json(F.struct("*")))


def is_broadcastable(df: DataFrame) -> bool:
    """Scan `df` to check whether its estimated size is within the broadcast limit."""
    return (
        df.select(F.sum(estimate_row_bytes())).first()[0] or 0
    ) <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limit. For skewed join keys, see `join_lookup`."""
    return F.broadcast(df) if is_broadcastable(df) else df


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or fitted parameters, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a lookup table as in `create_small_table`, adding a broadcast hint if it is within the limit."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = _to_arrow(rows, schema)
    df = spark.createDataFrame(arrow_table, schema)
    return F.broadcast(df) if arrow_table.nbytes <= get_broadcast_limit(spark) else df
