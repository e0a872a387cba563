"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split into content-defined chunks, and only the chunk digests are shuffled to find chunks shared by
multiple documents. Each shared chunk is encoded once and its token ids are joined back to those documents. The
remaining chunks are encoded locally and chunk boundaries are re-encoded, so the ids match those of the full text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col
from destirank.llm.chunks import chunk_digest, split_chunks, stitch_chunk_ids
from destirank.llm.documents import (
    join_with_bitmap_filter,
    unused_column_name,
    with_struct_fields,
)
from destirank.llm.texts import flat_map_texts, map_texts, to_struct
from destirank.llm.tokenizer import Tokenizer, broadcast_tokenizer
from destirank.operators.joins import skew_join
from destirank.runtime.scratch import materialize

CHUNK_BYTES = 512


def _encode_shared_chunks(
    df: DataFrame, get_tokenizer: Callable[[], Tokenizer], chunk_bytes: int
) -> DataFrame:
    """Given (holder, text) rows, return each holder's (digest, ids) pairs for chunks shared with other holders."""

    def hash_chunks(texts: pa.Array) -> pa.Array:
        unique_digests = [
            sorted(set(map(chunk_digest, chunks)))
            for chunks in split_chunks(texts, chunk_bytes)
        ]
        return pa.array(unique_digests, pa.list_(pa.binary()))

    def encode_assigned(
        texts: pa.Array, assigned_digests: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        by_digest = {
            chunk_digest(chunk): chunk
            for chunks in split_chunks(texts, chunk_bytes)
            for chunk in chunks
        }
        digests = [
            digest
            for digest in assigned_digests.flatten().to_pylist()
            if digest in by_digest
        ]
        ids = [get_tokenizer().encode(by_digest[digest]) for digest in digests]
        yield pa.record_batch(
            {
                "digest": pa.array(digests, pa.binary()),
                "ids": pa.array(ids, pa.binary()),
            }
        )

    digests_df = materialize(
        df.select(
            "holder",
            F.explode(map_texts(hash_chunks, "array<binary>", "text")).alias("digest"),
        )
    )
    holders_df = digests_df.groupBy("digest").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("other")
    )
    assigned_df = (
        holders_df.filter("holder != other")
        .groupBy("holder")
        .agg(F.collect_list("digest").alias("assigned"))
    )
    to_encode_df = join_with_bitmap_filter(
        df, materialize(assigned_df), "holder"
    ).dropDuplicates(["holder"])
    encoded_df = flat_map_texts(
        to_encode_df,
        encode_assigned,
        "digest binary, ids binary",
        "text",
        F.col("assigned"),
    )
    joined_df = skew_join(digests_df, materialize(encoded_df), ["digest"], "inner")
    return materialize(
        joined_df.groupBy("holder").agg(
            F.collect_set(F.struct("digest", "ids")).alias("shared")
        )
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    round_trip: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
    key_col: str = "doc_id",
) -> DataFrame:
    """Add `ids`, `n_chunks` and `n_shared_chunks`, plus the `decoded` text if `round_trip` is set.

    Null or empty text yields no token ids, and long text is never truncated. Each input row produces one output
    row, including duplicates and rows with a null key. The key is only used to distribute duplicate texts across
    tasks. Existing columns with the output names are overwritten.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        tokenizer = get_tokenizer()
        ids = []
        n_chunks = []
        n_shared = []
        for chunks, entries in zip(
            split_chunks(texts, chunk_bytes), shared_chunks.to_pylist(), strict=True
        ):
            ids_by_digest = {entry["digest"]: entry["ids"] for entry in entries or ()}
            cached = [
                ids_by_digest.get(chunk_digest(chunk)) if ids_by_digest else None
                for chunk in chunks
            ]
            encoded = [
                tokenizer.encode(chunk) if hit is None else hit
                for chunk, hit in zip(chunks, cached, strict=True)
            ]
            ids.append(
                np.frombuffer(
                    stitch_chunk_ids(
                        chunks, encoded, tokenizer.encode, tokenizer.longest_added_token
                    ),
                    "<i4",
                )
            )
            n_chunks.append(len(chunks))
            n_shared.append(len(chunks) - cached.count(None))
        decoded = (
            {"decoded": [tokenizer.decode(token_ids.tolist()) for token_ids in ids]}
            if round_trip
            else {}
        )
        return to_struct(
            ids=pa.array(ids, pa.list_(pa.int32())),
            n_chunks=n_chunks,
            n_shared_chunks=n_shared,
            **decoded
        )

    join_key = unused_column_name(docs, "holder")
    shared_col = unused_column_name(docs, "shared")
    keyed_df = docs.withColumn(
        join_key, F.xxhash64(quoted_col(key_col), quoted_col(text_col))
    )
    lookup_df = _encode_shared_chunks(
        keyed_df.select(join_key, quoted_col(text_col)).toDF("holder", "text"),
        get_tokenizer,
        chunk_bytes,
    )
    joined_df = join_with_bitmap_filter(
        keyed_df, lookup_df.toDF(join_key, shared_col), join_key, "left"
    )
    schema = (
        "ids array<int>, n_chunks bigint, n_shared_chunks bigint"
        + ", decoded string" * round_trip
    )
    return with_struct_fields(
        joined_df, map_texts(encode, schema, quoted_col(text_col), F.col(shared_col))
    ).drop(join_key, shared_col)


def decode_documents(
    df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into `decoded`, keeping special tokens. Null ids are skipped; null arrays yield empty text."""
    get_tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [get_tokenizer().decode(token_ids.as_py() or []) for token_ids in id_lists],
            pa.string(),
        )

    return df.withColumn("decoded", decode(F.array_compact(quoted_col(ids_col))))
