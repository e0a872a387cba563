"""Utilities for processing text columns with NumPy and Arrow in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.llm.expressions import sanitize_text
from destirank.runtime.session import apply_default_settings

BATCH_BYTES = 2**20

# Fixed overhead per row, so that a batch of very short texts also has a bounded row count.
_ROW_BYTES = 512

# Spark's default limit is 64 MB, and both the JVM and Python hold several copies of a batch.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * BATCH_BYTES // 4)
}


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about `BATCH_BYTES` in the first column. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch[0]).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // BATCH_BYTES)) + 1),
        len(batch),
    ]
    yield from (batch[start:stop] for start, stop in pairwise(bounds) if start < stop)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _prepare_udf_args(text: Column | str, extra_cols: Iterable[Column]) -> list[Column]:
    """Return the UDF input columns, and lower the session's Arrow batch size unless the user has set it."""
    apply_default_settings(SparkSession.active(), _SMALL_BATCH_CONF)
    return [
        column.alias(f"_{index}")
        for index, column in enumerate([sanitize_text(text), *extra_cols])
    ]


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply `func(texts, *extra_cols)` to Arrow arrays, producing one value per row. `texts` contains no nulls."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in _split_batch(pa.RecordBatch.from_struct_array(batch)):
                yield func(*sub_batch.columns)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return map_batches.asNondeterministic()(
        F.struct(*_prepare_udf_args(text, extra_cols))
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
    text: Column | str,
    *extra_cols: Column,
) -> DataFrame:
    """Apply `func(texts, *extra_cols)` to Arrow arrays, producing any number of rows. `texts` contains no nulls."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                yield from func(*sub_batch.columns)

    return df.select(*_prepare_udf_args(text, extra_cols)).mapInArrow(
        map_batches, schema
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: the start of each text, then the total length."""
    encoded = as_bytes(texts)
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(
        [0, *map(len, encoded)]
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a text batch. `codes` indexes into `vocabulary`; `owners` holds each word's text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = to_numpy(pc.binary_length(words)) > 0
        encoded = words.dictionary_encode()
        text_indices = to_numpy(pc.list_parent_indices(word_lists))
        return cls(
            encoded.dictionary,
            to_numpy(encoded.indices)[is_word].astype(np.int64),
            text_indices[is_word],
            len(texts),
        )

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up each word's value in an array with one value per vocabulary entry."""
        return to_numpy(vocab_values)[self.codes]

    def total(self, word_values: np.ndarray | None = None) -> np.ndarray:
        """Sum `word_values` per text, or count the words per text if omitted."""
        return np.bincount(self.owners, word_values, self.n_texts)

    def largest(self, word_values: np.ndarray) -> np.ndarray:
        """Return the maximum of the non-negative `word_values` per text, or 0 for a text with no words."""
        max_values = np.zeros(self.n_texts, word_values.dtype)
        np.maximum.at(max_values, self.owners, word_values)
        return max_values
