import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from destirank.llm.language import LanguageModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_prose,
)

SYLLABLES = {
    "en": "th er an on re ed in ha ou ly",
    "de": "sch ung ein ge ü keit er an",
    "es": "ción ña os que an ll",
}
TRAINING = [
    *(
        (generate_prose(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in (1, 1, 2, 3)
    ),
    ("a", "en"),
    (None, "en"),
    ("", "xx"),
    ("no language is stated", None),
]


def _count_contexts(lang: str, order: int) -> dict[bytes, Counter]:
    context_counts = defaultdict(Counter)
    for data in (
        text.encode() for text, text_lang in TRAINING if text_lang == lang and text
    ):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                context_counts[data[pos - length : pos]][byte] += 1
    return context_counts


def _code_length(text: str, context_counts: dict[bytes, Counter], order: int) -> float:
    data, bits = text.encode(), 0.0
    for ngram, frequency in Counter(
        data[max(pos - order, 0) : pos + 1] for pos in range(len(data))
    ).items():
        excluded = set()
        for start in range(len(ngram)):
            counts = context_counts.get(ngram[start:-1], {})
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            bits -= (
                frequency * math.log2(counts.get(ngram[-1], len(counts)) / total)
                if counts
                else 0
            )
            if ngram[-1] in counts:
                break
            excluded |= set(counts)
        else:
            bits += frequency * math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(TRAINING, "text string, lang string").withColumn(
        "node", F.lit("extra")
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_bytewise_reference(spark, training, order):
    trees = {lang: _count_contexts(lang, order) for lang in SYLLABLES}
    actual = (
        LanguageModel.fit(training, order)
        .identify(documents(spark, EDGE_CASE_ROWS, clashing=True))
        .collect()
    )
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(actual, "lang_pred", "score")
    for row in actual:
        if not any(char.isalpha() for char in row.text or ""):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, 0)
            continue
        bits = {
            lang: _code_length(row.text, tree, order) for lang, tree in trees.items()
        }
        assert row.lang_pred == min(sorted(bits), key=bits.get)
        assert row.code_bits == pytest.approx(min(bits.values()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (min(bits.values()) - n_bits) for n_bits in bits.values())
        )


def test_pruned_model_is_bounded_normalized_and_accurate(spark, training):
    model = LanguageModel.fit(training, max_nodes=300)
    for tree in model.trees.values():
        assert 50 < len(tree.nodes) - 1 <= 100
        for context in (b"", b"the", b"sch", b"zzz"):
            nodes = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(nodes)).sum() == pytest.approx(1)
    unseen = [
        (generate_prose(seed, 20, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10, 30)
    ]
    actual = model.identify(
        spark.createDataFrame(unseen, "text string, lang string")
    ).collect()
    assert all(row.lang_pred == row.lang for row in actual)


def test_language_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [("same text", "b"), ("same text", "a")], "text string, lang string"
    )
    assert {
        (row.lang_pred, row.score)
        for row in LanguageModel.fit(docs).identify(docs).collect()
    } == {("a", 0.5)}


def test_predicts_undetermined_without_training_data(training):
    model = LanguageModel.fit(training.limit(0))
    assert {row.lang_pred for row in model.identify(training).collect()} == {"und"}
    assert model.identify(training.limit(0)).collect() == []
