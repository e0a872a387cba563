"""Helpers for reading documents, building document keys and joining results without shuffling the full corpus."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from destirank.functions.columns import quoted_col, fill_null
from destirank.llm.expressions import sanitize_text
from destirank.runtime.scratch import materialize
from destirank.sources.tables import read_table

_MAX_BITMAP_BITS = 2**26


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark,
        f"{data_dir}/documents.parquet",
        StructType.fromDDL("doc_id bigint, text string"),
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read (doc_id, label) from the labels table, using `label_col` as the label."""
    labels = read_table(
        spark,
        f"{data_dir}/labels.parquet",
        StructType.fromDDL(f"doc_id bigint, {label_col} int"),
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def in_fold(fold: int, n_folds: int, key_col: str = "doc_id") -> Column:
    """Return true if the CRC-32 of the id string modulo `n_folds` equals `fold`. Null ids belong to no fold."""
    return fill_null(
        F.crc32(quoted_col(key_col).cast("string")) % n_folds == fold, False
    )


def document_key(key_col: str, text_col: str) -> Column:
    """Build a composite document key that sorts by id (nulls last), then by text hash.

    Rows with the same id and text count as one document. Unlike the raw id, this key is never null.
    """
    return F.struct(
        quoted_col(key_col).isNull().alias("unnamed"),
        quoted_col(key_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand `struct_col` into top-level columns, overwriting existing columns with the same names."""
    temp_col = unused_column_name(df, "result")
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_with_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a large `df` to a materialized `lookup_df` that matches only some of its rows.

    A bitmap of the hashed lookup keys (at most 2**20 64-bit words) is broadcast first, and only rows whose bit
    is set are shuffled. As the bitmap saturates, the cost approaches that of a regular join.
    """
    word_col = unused_column_name(df, "word")
    bits_col = unused_column_name(df, "bits")
    bit_index = F.pmod(F.xxhash64(on), _MAX_BITMAP_BITS).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap_df = lookup_df.groupBy(F.shiftright(bit_index, 6).alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    probe_df = df.join(
        F.broadcast(bitmap_df), F.shiftright(bit_index, 6) == F.col(word_col), "left"
    )
    may_match = fill_null(F.col(bits_col).bitwiseAND(bit_mask) != 0, False)
    joined_df = (
        probe_df.filter(may_match).drop(word_col, bits_col).join(lookup_df, on, how)
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        probe_df.filter(~may_match).drop(word_col, bits_col), allowMissingColumns=True
    )


@dataclass(frozen=True)
class LabelledExamples:
    """Labelled examples from a corpus, deduplicated by text so that duplicates are not overweighted."""

    documents: DataFrame
    labels: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        text_col: str = "text",
        key_col: str = "doc_id",
    ) -> Self:
        """Build examples by joining `docs` to a table of ids and `label` values.

        Null ids, ids with no matching document and labels other than 0 and 1 are ignored. Conflicting labels
        for the same text are resolved by majority vote, with ties going to 1.
        """
        documents = docs.select(
            document_key(key_col, text_col).alias("document"),
            sanitize_text(quoted_col(text_col)).alias("text"),
        )
        valid_labels = labels.select(
            quoted_col(key_col).alias("id"), F.col("label").cast("int")
        ).filter(F.col("label").isin(0, 1))
        majority_labels = (
            documents.join(valid_labels, F.col("document.id") == F.col("id"))
            .groupBy("document.hash")
            .agg(
                F.min("document").alias("document"),
                F.round(F.avg("label")).cast("int").alias("label"),
            )
        )
        return cls(documents, materialize(majority_labels))

    def texts(self, limit: int | None = None) -> DataFrame:
        """Return (hash, text, label) for all examples, or for a deterministic sample of at most `limit` rows."""
        selected_labels = (
            self.labels
            if limit is None
            else materialize(self.labels.orderBy("hash").limit(limit))
        )
        return (
            join_with_bitmap_filter(self.documents, selected_labels, "document")
            .dropDuplicates(["document"])
            .drop("document")
        )
