"""Chunked event counting with bounded memory, regardless of partition size.

A single aggregation by id and value holds about one entry per event, spills on large inputs, and repeats the id for
every value in the shuffle. Instead, each task pre-aggregates one chunk of events at a time and emits one row per id.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from destirank.functions.numbers import split_fixed_point
from destirank.runtime.arrays import flatten_lists
from destirank.schema import SECONDS

_CHUNK_BYTES = 8 * 2**20


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], chunk_bytes
    for batch in filter(len, batches):
        buffer.append(batch)
        remaining_bytes -= batch.nbytes
        if remaining_bytes <= 0:
            yield pa.Table.from_batches(buffer)
            buffer, remaining_bytes = [], chunk_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_by_group(group_indices: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    float_sums = np.bincount(group_indices, amounts)
    sums = np.zeros(len(float_sums), np.int64)
    np.add.at(sums, group_indices, amounts)
    if (np.abs(float_sums - sums) > 2.0**63).any():
        raise OverflowError("The seconds of one id do not fit a 64-bit integer.")
    return sums


def _aggregate_per_id(
    table: pa.Table,
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: pa.Array,
    amounts: np.ndarray,
) -> pa.RecordBatch:
    """Sum the seconds in `table` and the value counts per id. `row_indices` maps each value to its row in `table`."""
    encoded_ids = table["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    encoded_values = values.dictionary_encode()
    id_codes = encoded_ids.indices.to_numpy().astype(np.int64)
    value_codes = encoded_values.indices.fill_null(-1).to_numpy()
    col_stride = max(1, len(encoded_values.dictionary))
    id_stride = col_stride * int(col_indices.max(initial=0) + 1)
    is_not_null = value_codes >= 0
    keys = (
        id_codes.take(row_indices) * id_stride
        + col_indices * np.int64(col_stride)
        + value_codes
    )
    keys, key_indices = np.unique(keys[is_not_null], return_inverse=True)
    offsets = np.searchsorted(
        keys, np.arange(len(encoded_ids.dictionary) + 1) * id_stride
    ).astype(np.int32)
    output_col_indices, value_codes = np.divmod(keys % id_stride, col_stride)
    flat_arrays = {
        "columns": output_col_indices.astype(np.int8),
        "values": encoded_values.dictionary.take(value_codes),
        "amounts": np.bincount(key_indices, amounts[is_not_null]).astype(np.int64),
    }
    return pa.record_batch(
        {"id": encoded_ids.dictionary}
        | {
            name: _sum_by_group(id_codes, table[name].to_numpy())
            for name in ("whole", "millionths")
        }
        | {
            name: pa.ListArray.from_arrays(offsets, entries)
            for name, entries in flat_arrays.items()
        }
    )


def _count(events: pa.Table, columns: Sequence[str]) -> pa.RecordBatch:
    values = pa.concat_arrays(
        [chunk for name in columns for chunk in events[name].chunks]
    )
    col_indices, row_indices = np.indices((len(columns), len(events))).reshape(2, -1)
    return _aggregate_per_id(
        events, row_indices, col_indices, values, np.ones(len(values))
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts sorted by id. Each batch's last id is carried over, as it may continue in the next batch."""
    carryover = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(pending.cast(batch.schema) for pending in carryover), batch]
        )
        values = table["values"].combine_chunks()
        row_indices = np.arange(len(table)).repeat(values.value_lengths())
        merged = _aggregate_per_id(
            table,
            row_indices,
            flatten_lists(table["columns"]),
            values.flatten(),
            flatten_lists(table["amounts"]),
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def count_per_id(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per id, with total seconds as `whole` and `millionths` and value counts in three parallel arrays.

    The arrays hold each entry's index into `columns`, its value (`values`) and its count (`amounts`).
    All `columns` must have the same type. Null values are not counted.
    """
    whole, millionths = split_fixed_point(SECONDS)
    dtypes = dict(events.dtypes)
    chunk_bytes = _CHUNK_BYTES
    schema = (
        f"id {dtypes['id']}, whole bigint, millionths bigint, "
        f"columns array<tinyint>, values array<{dtypes[columns[0]]}>, amounts array<bigint>"
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_count(chunk, columns) for chunk in _iter_chunks(batches, chunk_bytes))

    events = events.select(
        "id", whole.alias("whole"), millionths.alias("millionths"), *columns
    )
    return (
        events.mapInArrow(count_partition, schema)
        .repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(_merge, schema)
    )
