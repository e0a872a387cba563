"""Queries that run each operator on a directory's full `documents` table, replacing large outputs with digests.

The classifiers exclude one fold of the ids from training and flag it as `held_out`, so their results can be audited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.llm import bpe, line_dedup, packing, pii, repetition, simhash
from destirank.llm.documents import (
    LabelledExamples,
    in_fold,
    read_documents,
    read_labels,
)
from destirank.llm.language import LanguageModel
from destirank.llm.pii_labelers import BASE_KINDS
from destirank.llm.quality import QualityModel
from destirank.llm.toxicity import ToxicityModel

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3

# (held-out fold, number of folds)
LANGUAGE_HOLDOUT = (1, 3)
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)


def _load_training_examples(
    docs: DataFrame, data_dir: str, label: str, holdout: tuple[int, int]
) -> LabelledExamples:
    return LabelledExamples.of(
        docs, read_labels(docs.sparkSession, data_dir, label).filter(~in_fold(*holdout))
    )


def _select_predictions(scored_df: DataFrame, holdout: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir`."""
    return ToxicityModel.fit(
        _load_training_examples(docs, data_dir, "toxic", TOXICITY_HOLDOUT)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so readers can verify their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_documents(
        read_documents(spark, sf_dir).select("doc_id", "text"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return with_checksums(packing.pack_documents(read_documents(spark, sf_dir))).drop(
        "ids"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line count."""
    return line_dedup.drop_repeated_lines(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the language labels outside the held-out fold."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    model = QualityModel.fit(
        _load_training_examples(docs, sf_dir, "quality", QUALITY_HOLDOUT)
    )
    return _select_predictions(model.score(docs), QUALITY_HOLDOUT)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return _select_predictions(fit_toxicity(docs, sf_dir).score(docs), TOXICITY_HOLDOUT)


def repetition_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    metrics_df = repetition.apply_rules(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return metrics_df.select(
        "doc_id", *base_cols, "kept", "n_repeats", "longest_repeat", "covered"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the base patterns."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    base_kinds = [kind.name for kind in BASE_KINDS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    spans_df = pii.PersonalDataModel.fit(docs).find(docs)
    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(pii.format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )
