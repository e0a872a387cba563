"""Base class for streaming jobs that write each micro-batch to a store as a single commit."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from destirank.runtime import files
from destirank.runtime.scratch import checkpoint, temporary_folder
from destirank.runtime.session import temporary_default_settings, map_concurrently
from destirank.sources.store import Rule, Store
from destirank.sources.waves import WAVES, write_waves

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `folder`, reading at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `path`.

    Commit numbers are derived from batch IDs, which makes writes idempotent. When Spark replays a batch after
    a restart, its commit either already exists or was never visible, so no rows are lost or duplicated.
    """

    tables: ClassVar[Mapping[str, Rule]]
    output_mode: ClassVar[str] = "append"
    stateful: ClassVar[bool] = False
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path, self.tables)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to commit to each table for one micro-batch of the plan's output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest commit."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without one, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        partition_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with temporary_default_settings(
            self.spark, {**partition_settings, **self.settings}
        ):
            return writer.foreachBatch(self._commit).start(
                checkpointLocation=f"{self.store.path}/_checkpoint"
            )

    def backfill(self, *tables: DataFrame, num_chunks: int = WAVES) -> DataFrame:
        """Backfill a new job from existing tables in chunks, restarting from its checkpoint for each chunk."""
        spark = self.spark
        row_block_id = F.shiftright(F.monotonically_increasing_id(), 5)
        staged_paths = map_concurrently(
            spark, lambda df: write_waves(df, row_block_id, num_chunks), tables
        )
        landing_dirs = [temporary_folder(spark) for _ in tables]
        streams = [
            read_parquet_stream(spark, folder, df.schema)
            for folder, df in zip(landing_dirs, tables, strict=True)
        ]
        for chunk_index, chunk_paths in enumerate(zip_longest(*staged_paths)):
            for chunk_path, landing_dir in zip(chunk_paths, landing_dirs, strict=True):
                if chunk_path:
                    files.move(spark, chunk_path, f"{landing_dir}/{chunk_index}")
            self.start(*streams).awaitTermination()
        return self.result()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stateful:
            # Spark updates state as the batch is evaluated, so evaluate it exactly once, even on a replay.
            batch_df = checkpoint(batch_df)
        if not self.store.has(batch_id + 1):
            self.store.commit(batch_id + 1, **self.changes(batch_df))
