"""Store intermediate results on shared storage so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from destirank.runtime import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without the setting. It then works in its warehouse, where a later process
    finds what an interrupted one left.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(files.make_temporary_folder(spark, folder))
    return folder.rstrip("/")


def new_output_location(spark: SparkSession, name: str) -> str:
    """Return a unique path for a job with no configured output location. It is deleted on application exit."""
    return f"{temporary_folder(spark)}/{name}"


def get_resumable_location(spark: SparkSession, prefix: str, key: str) -> str:
    """Return a deterministic path in the shared folder for `prefix` and `key`, so that a job can resume."""
    return (
        f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid5(uuid.NAMESPACE_URL, key).hex}"
    )


def temporary_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder that is deleted on application exit."""
    return files.make_temporary_folder(spark, get_shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back.

    Downstream plans start from a Parquet scan, which gives them column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = temporary_folder(spark)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
