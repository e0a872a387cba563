"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than one with many
short ones. Documents are hash-partitioned into pools of a few thousand, each a representative sample of the
corpus, and each pool is packed independently.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col, fill_null
from destirank.llm.texts import flat_map_texts
from destirank.llm.tokenizer import ID_BYTES, pack_ids, broadcast_tokenizer


class Placement(NamedTuple):
    """Assignment of `length` tokens of an item, starting at index `skipped`, to `offset` in a sequence."""

    item: int
    skipped: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    n tokens cost `linear_cost * n + quadratic_cost * n**2`; the default ratio models a transformer with hidden
    size 1,024. Documents are never split to fill a gap smaller than `min_gap`. Each pool holds about `pool_size`
    documents, or sequence-length segments of longer ones, which bounds memory use per task.
    """

    capacity: int = 2048
    end_id: int = 1
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 1024)
    min_gap: int = 16
    pool_size: int = 4096

    def cost(self, length: int) -> float:
        return self.linear_cost * length + self.quadratic_cost * length**2

    def place(self, lengths: Sequence[int]) -> list[Placement]:
        """Greedily assign items, longest first, to the lowest-cost sequence they fit in. Ties go to the lowest index.

        Starts with the minimum number of sequences that could hold all tokens. An item that fits nowhere is split
        to fill the largest gap, and its remainder is requeued. A new sequence is opened only when all gaps are
        smaller than `min_gap`.
        """
        pending = sorted((-length, item, 0) for item, length in enumerate(lengths))
        costs = [0.0] * math.ceil(sum(lengths) / self.capacity)
        # Item lengths never increase, so a sequence in `cost_heap` has enough space until it is assigned an item.
        space_heap = [(-self.capacity, sequence) for sequence in range(len(costs))]
        cost_heap = []
        placements = []
        while pending:
            negative_length, item, skipped = heapq.heappop(pending)
            length = -negative_length
            while space_heap and -space_heap[0][0] >= length:
                negative_space, sequence = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (costs[sequence], sequence, -negative_space))
            if cost_heap:
                _, sequence, free_space = heapq.heappop(cost_heap)
            elif space_heap and -space_heap[0][0] >= self.min_gap:
                negative_space, sequence = heapq.heappop(space_heap)
                free_space = -negative_space
                heapq.heappush(
                    pending, (free_space - length, item, skipped + free_space)
                )
                length = free_space
            else:
                sequence, free_space = len(costs), self.capacity
                costs.append(0.0)
            placements.append(
                Placement(item, skipped, length, sequence, self.capacity - free_space)
            )
            costs[sequence] += self.cost(length)
            if free_space > length:
                heapq.heappush(space_heap, (length - free_space, sequence))
        return placements


def _tokenize_into_segments(
    docs: DataFrame,
    tokenizer_path: str | None,
    packing: PackingConfig,
    text: str,
    key: str,
) -> DataFrame:
    """Tokenize each document and split its token ids into segments no longer than one sequence.

    `repeat` is an occurrence counter among rows with the same id and tokens. Those rows are interchangeable, so
    a retried task produces the same segments regardless of row order.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    end_token = pack_ids([packing.end_id])
    occurrences = Counter()

    def segment_batch(texts: pa.Array, keys: pa.Array) -> Iterator[pa.RecordBatch]:
        rows = []
        for row_idx, (encoded, doc_id) in enumerate(
            zip(tokenizer().encode_many(texts), keys.to_pylist(), strict=True)
        ):
            ids = encoded + end_token
            n_tokens = len(ids) // ID_BYTES
            fingerprint = (doc_id, xxhash.xxh3_128_intdigest(ids))
            occurrences[fingerprint] += 1
            for start in range(0, n_tokens, packing.capacity):
                rows.append(
                    (
                        row_idx,
                        occurrences[fingerprint],
                        start,
                        n_tokens,
                        _slice_ids(ids, start, packing.capacity),
                    )
                )
        row_indices, *values = map(list, zip(*rows, strict=True))
        yield pa.record_batch(
            [keys.take(row_indices), *values],
            ["doc_id", "repeat", "start", "doc_tokens", "ids"],
        )

    key_type = docs.schema[key].dataType.simpleString()
    schema = (
        f"doc_id {key_type}, repeat bigint, start bigint, doc_tokens bigint, ids binary"
    )
    return flat_map_texts(
        docs, segment_batch, schema, quoted_col(text), quoted_col(key)
    )


def _slice_ids(ids: bytes, start: int, length: int) -> bytes:
    return ids[start * ID_BYTES : (start + length) * ID_BYTES]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Pack documents and return one row per chunk: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    `end_id` is appended to each document's token ids, so a null or empty text yields one token. A chunk covers
    `length` tokens from index `start` and is placed at `offset` in its sequence; `ids` stores them as little-endian
    uint32 values. Every token belongs to exactly one chunk, regardless of document length.

    All rows are packed, including duplicates and rows with a null id. Other columns are ignored. The result never
    depends on row order, and depends on partitioning only if some rows share the same id and tokens.
    """
    # Each token covers at least one byte, so this is an upper bound and errs towards smaller pools.
    max_segments = F.sum(
        1 + F.floor(F.octet_length(fill_null(quoted_col(text), "")) / packing.capacity)
    )
    n_pools = math.ceil((docs.select(max_segments).first()[0] or 1) / packing.pool_size)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        ids = pool["ids"].to_pylist()
        starts = pool["start"].to_pylist()
        pool_id = pool["pool"][0].as_py()
        chunks = packing.place([len(segment_ids) // ID_BYTES for segment_ids in ids])
        row_indices = [chunk.item for chunk in chunks]
        columns = {
            "doc_id": pool["doc_id"].take(row_indices),
            "start": [starts[chunk.item] + chunk.skipped for chunk in chunks],
            "length": [chunk.length for chunk in chunks],
            "doc_tokens": pool["doc_tokens"].take(row_indices),
            "sequence_id": [chunk.sequence * n_pools + pool_id for chunk in chunks],
            "offset": [chunk.offset for chunk in chunks],
            "ids": [
                _slice_ids(ids[chunk.item], chunk.skipped, chunk.length)
                for chunk in chunks
            ],
        }
        return pa.table(columns)

    segments = _tokenize_into_segments(docs, tokenizer_path, packing, text, key)
    pooled = segments.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "repeat", "start", "ids"), n_pools)
    )
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("start", "length", "doc_tokens", "sequence_id", "offset")
    )
    return pooled.groupBy("pool").applyInArrow(
        pack_pool,
        f"doc_id {dict(pooled.dtypes)['doc_id']}, {bigint_fields}, ids binary",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into (sequence_id, n_tokens, lengths, ids) rows, ready for a data loader.

    `lengths` defines the attention boundaries. A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens)
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(ids, padded_length * ID_BYTES, F.lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        padded_ids.alias("ids"),
    )
