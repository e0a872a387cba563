"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

The data folder must contain `documents.parquet` and `labels.parquet`. Each stage consumes the full output of the
previous one and is materialized before the next starts, so losing an executor never recomputes an earlier stage.
All stages except the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.llm.documents import read_documents, unused_column_name
from destirank.llm.expressions import has_word
from destirank.llm.line_dedup import drop_repeated_lines
from destirank.llm.packing import pack_documents
from destirank.llm.pii import PersonalDataModel
from destirank.llm.queries import THRESHOLD, fit_toxicity, with_checksums
from destirank.llm.simhash import drop_near_duplicates
from destirank.runtime.scratch import materialize
from destirank.runtime.session import build_session


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after the text changes. Rows with null text keep their existing count."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep null and empty texts, and all rows if there are no training labels."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs, THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents left with no words. Already empty ones are kept."""
    removed_col = unused_column_name(docs, "removed")
    deduped_df = drop_repeated_lines(docs, output=removed_col)
    return _update_char_counts(
        deduped_df.filter((F.col(removed_col) == 0) | has_word("text")).drop(
            removed_col
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Duplicate rows form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped, and text without PII is unchanged."""
    return _update_char_counts(PersonalDataModel.fit(docs).mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed segments with their ids and positions. Null or empty text yields only an EOS token."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
