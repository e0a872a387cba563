"""Near-duplicate document detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

The bit masks guarantee that two fingerprints within the Hamming radius collide under at least one mask, so there
are no false negatives. Fingerprints are deduplicated first. Oversized buckets are split recursively on the
bits their mask does not use, and each bucket emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col, array_literal
from destirank.llm.components import connected_components, find_local_roots
from destirank.llm.documents import (
    document_key,
    join_with_bitmap_filter,
    unused_column_name,
)
from destirank.llm.texts import as_bytes, map_texts
from destirank.operators.columns import union_all
from destirank.operators.joins import join_lookup, skew_join
from destirank.runtime.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_BUCKET_KEYS = ["table", "bits"]


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of `shingle_words` words. Fingerprints match at a Hamming distance of at most `radius`.

    `bucket_size` caps the number of fingerprints compared pairwise. It affects performance only, not the result.
    """

    shingle_words: int = 3
    radius: int = 3
    bucket_size: int = 1024

    def __post_init__(self):
        if self.bucket_size < 2**self.radius:
            raise ValueError("A bucket must hold at least 2 ** radius fingerprints.")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a 64-bit fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

        ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single shingle.
        Null texts and texts with no words hash to 0.
        """
        return map_texts(
            lambda texts: pa.array(map(self._vote, as_bytes(texts)), pa.int64()),
            "bigint",
            text,
        )

    def _vote(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for hashes in batched(
            map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
        ):
            bit_counts += (
                np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
                .reshape(-1, 64)
                .sum(0, np.int32)
            )
            n_shingles += len(hashes)
        return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending `base_mask` such that any `radius` free bits are all excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and mask v includes the bits whose
    vector has an odd dot product with v. Since `radius` vectors cannot span the space, some v is orthogonal to
    all of them, and its mask includes none of their bits.
    """
    # Unit vectors come first, so that every mask gains a bit even when few are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in (1 << np.arange(64)).tolist() if not bit & base_mask]
    return [
        base_mask
        + sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & v).bit_count() % 2
        )
        for v in vectors
    ]


def _assign_buckets(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so every close pair shares one. Return (table, bits, fingerprint)."""
    masks, tables_to_split, finalized_dfs = [0], [0], []
    pending_df = fingerprints.select(F.lit(0).alias("parent"), "fingerprint")
    while True:
        children = [[] for _ in masks]
        for parent in tables_to_split:
            child_masks = covering_masks(simhash.radius, masks[parent])
            children[parent] = [
                {"table": table, "mask": mask}
                for table, mask in enumerate(child_masks, len(masks))
            ]
            masks += child_masks
        tables = F.get(
            array_literal(children, "array<struct<table: int, mask: bigint>>"),
            F.col("parent"),
        )
        bits = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
        bucketed_df = pending_df.select("fingerprint", F.inline(tables)).select(
            "table", bits, "fingerprint"
        )
        oversized_df = materialize(
            bucketed_df.groupBy(_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > simhash.bucket_size)
            .drop("count")
        )
        tables_to_split = sorted(oversized_df.select(F.collect_set("table")).first()[0])
        if not tables_to_split:
            return union_all(*finalized_dfs, bucketed_df)
        finalized_dfs.append(
            join_lookup(bucketed_df, oversized_df, _BUCKET_KEYS, "left_anti")
        )
        pending_df = join_lookup(bucketed_df, oversized_df, _BUCKET_KEYS, "left_semi")
        pending_df = materialize(
            pending_df.select(F.col("table").alias("parent"), "fingerprint")
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket ids, fingerprints) from sorted rows, rebatched so that no bucket spans two batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                np.array([column.to_numpy() for column in batch.columns], np.int64),
            ]
        )
        bucket_ids = np.cumsum(
            np.r_[False, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield bucket_ids[:last_bucket_start], rows[2, :last_bucket_start]
        carryover = rows[:, last_bucket_start:]
    yield np.zeros(carryover.shape[1], np.int64), carryover[2]


def _find_close_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return same-bucket fingerprint pairs within Hamming distance `radius`, comparing rows at increasing offsets."""
    bucket_ids, indices, offset = (
        np.append(bucket_ids, -1),
        np.arange(len(bucket_ids)),
        1,
    )
    pairs = [np.empty((2, 0), np.int64)]
    while len(indices := indices[bucket_ids[indices] == bucket_ids[indices + offset]]):
        candidates = fingerprints[[indices, indices + offset]]
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= radius,
            ]
        )
        offset += 1
    return np.hstack(pairs)


def cluster_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return (fingerprint, root) for each of the distinct `fingerprints` that has a neighbour within the radius.

    Fingerprints share a root if and only if they are in the same connected component of the neighbour graph.
    """

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            find_local_roots(*_find_close_pairs(*rows, simhash.radius))
            for rows in _iter_complete_buckets(batches)
        )

    buckets = (
        _assign_buckets(fingerprints, simhash)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    edges = buckets.mapInArrow(
        build_spanning_forests, "node bigint, root bigint"
    ).filter("node != root")
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_duplicate_groups(
    docs: DataFrame, simhash: SimHash, text_col: str, id_col: str
) -> DataFrame:
    """Return (fingerprint, document, leader) per row, where `leader` is the group's smallest document key."""
    fingerprint = simhash.fingerprint(quoted_col(text_col)).alias("fingerprint")
    fingerprinted_df = materialize(
        docs.select(document_key(id_col, text_col).alias("document"), fingerprint)
    )
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    clustered_df = materialize(
        cluster_fingerprints(distinct_df, simhash).join(distinct_df, "fingerprint")
    )
    canonical_by_root = materialize(
        clustered_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_by_fingerprint = skew_join(
        clustered_df, canonical_by_root, ["root"]
    ).select("fingerprint", "leader")
    canonical_key = F.coalesce("leader", "first").alias("leader")
    lookup_df = distinct_df.join(
        canonical_by_fingerprint, "fingerprint", "left"
    ).select("fingerprint", canonical_key)
    return skew_join(fingerprinted_df, materialize(lookup_df), ["fingerprint"])


def find_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labelling each connected component with its smallest id.

    Produces one row per input row, including duplicates, and never truncates texts. Null texts and texts with no
    words have fingerprint 0 and are matched like any other. `component_id` is null only if every id in the
    component is null. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, simhash, text_col, id_col)
    return groups.select(
        F.col("document.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    key_col = unused_column_name(docs, "document")
    keep_col = unused_column_name(docs, "stays")
    key_counts = (
        _assign_duplicate_groups(docs, simhash, text_col, id_col)
        .groupBy("document", "leader")
        .count()
    )
    duplicate_keys = key_counts.filter("document != leader OR count > 1").select(
        "document", F.expr("document = leader")
    )
    keep_flags = materialize(duplicate_keys.toDF(key_col, keep_col))
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    unique_df = join_with_bitmap_filter(keyed_df, keep_flags, key_col, "left").filter(
        F.col(keep_col).isNull()
    )
    deduplicated_df = join_with_bitmap_filter(
        keyed_df, keep_flags.filter(keep_col), key_col
    ).dropDuplicates([key_col])
    return unique_df.unionByName(deduplicated_df).drop(key_col, keep_col)
