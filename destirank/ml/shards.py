"""Training data cached in blocks for iterative algorithms.

Each pass computes per-block vectors, such as gradients or histograms. They are summed by key, first within each
task and then across a shuffle, so only model-sized results ever leave the executors. Blocks are compressed, since
consecutive rows are largely identical. They are checkpointed as well as cached, so recovering from executor loss
only requires rereading them rather than recomputing earlier passes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.operators.columns import union_all
from destirank.runtime.arrays import to_lists
from destirank.runtime.scratch import checkpoint

MAX_SHARD_BYTES = 64 * 2**20
_SHARDS_PER_TASK = 8
_FAN_IN = 64

_CODEC = "lz4_raw"
_BLOCK_SCHEMA = "shard int, size bigint, records binary"

# Histograms are sparse, so each vector is serialised as a bitmap plus its non-zero values.
_SUMS_SCHEMA = "key array<int>, size bigint, filled binary, amounts binary"

Key = tuple[int, ...]
PackFn = Callable[[pa.Table], dict[str, np.ndarray]]
EmitFn = Callable[[int, np.ndarray], Iterable[tuple[Key, np.ndarray]]]
FinalizeFn = Callable[[Key, np.ndarray], np.ndarray]


def shard_count(num_rows: int, row_bytes: int, min_rows: int, parallelism: int) -> int:
    """Return the number of shards: one per `min_rows` rows up to `parallelism`, or more to fit `MAX_SHARD_BYTES`."""
    return max(
        math.ceil(num_rows * row_bytes / MAX_SHARD_BYTES),
        min(parallelism, math.ceil(num_rows / min_rows)),
    )


def _serialize_block(shard: int, records: np.ndarray) -> pa.RecordBatch:
    payload = pa.compress(records.view(np.uint8), _CODEC, asbytes=True)
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "size": [records.nbytes],
            "records": [payload],
        }
    )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for shard, size, payload in zip(
            batch["shard"], batch["size"], batch["records"], strict=True
        ):
            yield shard.as_py(), np.frombuffer(
                pa.decompress(payload.as_buffer(), size.as_py(), _CODEC), dtype
            )


def _pack_sorted_shard(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, pack_fn: PackFn
) -> tuple[int, np.ndarray]:
    """Return the shard number and its records sorted by id. Batches are buffered compressed to avoid a second copy."""
    ids, compressed_batches = [], []
    for batch in batches:
        records = np.zeros(len(batch), dtype)
        for field, values in pack_fn(pa.Table.from_batches([batch])).items():
            records[field] = values
        compressed_batches.append(_serialize_block(batch["shard"][0].as_py(), records))
        # Copy the ids, since a reference to the column would keep the whole batch in memory.
        ids.append(batch["id"].take(np.arange(len(batch))))
    ranks = np.argsort(pc.sort_indices(pa.chunked_array(ids)))
    offset = 0
    sorted_records = np.zeros(len(ranks), dtype)
    for shard, records in _deserialize_blocks(compressed_batches, dtype):
        sorted_records[ranks[offset : offset + len(records)]] = records
        offset += len(records)
    return shard, sorted_records


def _serialize_sums(key: Key, sums: np.ndarray) -> pa.RecordBatch:
    values = np.asarray(sums, np.float64).ravel()
    nonzero_mask = values != 0
    payload = {
        "filled": [np.packbits(nonzero_mask).tobytes()],
        "amounts": [values[nonzero_mask].tobytes()],
    }
    return pa.record_batch(
        {"key": to_lists(np.array([key], np.int32)), "size": [len(values)], **payload}
    )


def _deserialize_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Key, np.ndarray]]:
    for batch in batches:
        for key, size, bitmap, amounts in zip(
            *batch.select(["key", "size", "filled", "amounts"]).columns, strict=True
        ):
            sums = np.zeros(size.as_py())
            nonzero_mask = np.unpackbits(
                np.frombuffer(bitmap.as_buffer(), np.uint8), count=len(sums)
            ).view(bool)
            sums[nonzero_mask] = np.frombuffer(amounts.as_buffer())
            yield tuple(key.as_py()), sums


def _reduce_by_key(
    partial_sums: Iterable[tuple[Key, np.ndarray]],
) -> Iterable[tuple[Key, np.ndarray]]:
    totals = {}
    for key, sums in partial_sums:
        if key in totals:
            totals[key] += sums
        else:
            totals[key] = sums.copy()
    return totals.items()


def _finalize_sums(
    totals: Iterable[tuple[Key, np.ndarray]], finish: FinalizeFn | None
) -> Iterator[pa.RecordBatch]:
    return (
        _serialize_sums(key, finish(key, sums) if finish else sums)
        for key, sums in totals
    )


def _aggregate_partial_sums(
    partial_sums: DataFrame, *keys: str, finish: FinalizeFn | None = None
) -> DataFrame:
    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _finalize_sums(_reduce_by_key(_deserialize_sums(batches)), finish)

    return partial_sums.groupBy(*keys).applyInArrow(merge_sums, _SUMS_SCHEMA)


class Shards:
    """Rows with a `shard` number below `count`, packed by `pack_fn` into one array of type `dtype` per shard.

    Each task reads up to `per_task` blocks, one at a time. To avoid stragglers, the number of `tasks` is a multiple
    of `cores` (default: all available cores), capped at `count`. Use as a context manager to unpersist on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        count: int,
        dtype: np.dtype,
        pack_fn: PackFn,
        fan_in: int = _FAN_IN,
        per_task: int = _SHARDS_PER_TASK,
        cores: int | None = None,
    ):
        def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _serialize_block(*_pack_sorted_shard(batches, dtype, pack_fn))

        cores = cores or df.sparkSession.sparkContext.defaultParallelism
        self._count = count
        self._record = dtype
        self._fan_in = fan_in
        self.tasks = min(count, cores * math.ceil(count / (cores * per_task)))
        blocks = (
            df.repartitionById(self.tasks, "shard")
            .groupBy("shard")
            .applyInArrow(pack_shard, _BLOCK_SCHEMA)
        )
        self._hold(blocks)

    def _hold(self, blocks: DataFrame) -> None:
        self._blocks, self._in_lanes = checkpoint(blocks).persist(), {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def map(
        self, map_fn: Callable[[np.ndarray], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `map_fn` to each block and return the resulting rows."""
        dtype = self._record

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, records in _deserialize_blocks(batches, dtype):
                yield from map_fn(records)

        return self._blocks.mapInArrow(map_partition, schema)

    def sum(
        self, *emitters: EmitFn, finish: FinalizeFn | None = None
    ) -> dict[Key, np.ndarray]:
        """Sum the vectors from each `emit(shard, records)` by key in one pass, then apply `finish` to each total.

        Each emitter reads the blocks in its own tasks, which hold a running total for each of its keys. Across all
        emitters, a key must be emitted at most once per block.
        """
        dtype = self._record
        is_single_task = self.tasks == 1
        needs_combine = self._count > self.tasks

        def emit_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[Key, np.ndarray]]:
            for batch in batches:
                for emitter_idx, block in zip(
                    batch["lane"].to_pylist(),
                    _deserialize_blocks([batch], dtype),
                    strict=True,
                ):
                    yield from (
                        (key, np.asarray(sums, np.float64).ravel())
                        for key, sums in emitters[emitter_idx](*block)
                    )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = emit_partial_sums(batches)
            return _finalize_sums(
                _reduce_by_key(partial_sums) if needs_combine else partial_sums,
                finish if is_single_task else None,
            )

        if len(emitters) not in self._in_lanes:
            emitter_inputs = [
                self._blocks.withColumn("lane", F.lit(emitter_idx))
                for emitter_idx in range(len(emitters))
            ]
            self._in_lanes[len(emitter_inputs)] = union_all(*emitter_inputs)
        totals = self._in_lanes[len(emitters)].mapInArrow(sum_partition, _SUMS_SCHEMA)
        if self.tasks > self._fan_in:
            # Tree aggregation: merge groups of tasks first, so that no reducer reads from every task.
            totals = _aggregate_partial_sums(
                totals.withColumn(
                    "group", F.floor(F.spark_partition_id() / self._fan_in)
                ),
                "key",
                "group",
            )
        if not is_single_task:
            totals = _aggregate_partial_sums(totals, "key", finish=finish)
        return dict(_deserialize_sums(totals.toArrow().to_batches()))

    def update(self, update_fn: Callable[[int, np.ndarray], np.ndarray]) -> None:
        """Replace each block with the result of `update_fn(shard, records)`."""
        dtype = self._record
        previous_blocks = self._blocks

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(shard, update_fn(shard, records))
                for shard, records in _deserialize_blocks(batches, dtype)
            )

        self._hold(previous_blocks.mapInArrow(update_partition, _BLOCK_SCHEMA))
        previous_blocks.unpersist()
