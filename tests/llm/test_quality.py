import numpy as np
import pyarrow as pa
import pytest

from destirank.llm.documents import LabelledExamples
from destirank.llm.quality import QualityModel, embed, term_counts, knn_vote
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD,
    assert_extra_columns_preserved,
    to_sorted_tuples,
    documents,
    labels,
    generate_prose,
)


def _make_example(seed: int) -> tuple[str, int]:
    """Generate a (text, label) pair: prose (label 1) or one of three kinds of low-quality text (label 0)."""
    words = generate_prose(seed, 30 + seed % 50).split()
    low_quality = [
        " ".join(f"{word.upper()}!!" for word in words),
        " >> ".join(words),
        " ".join(sorted(words[:6] * 9)),
    ]
    return (low_quality[seed % 8], 0) if seed % 8 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((n, _make_example(n)[0]) for n in range(100, 400))],
        clashing=True,
    )
    labels_df = labels(spark, [(n, _make_example(n)[1]) for n in range(100, 400)])
    return QualityModel.fit(
        LabelledExamples.of(docs, labels_df), dimensions=16, max_examples=200
    )


def test_classifies_unseen_documents_with_capped_training_sample(spark, model):
    assert model.vectors.shape == (200, 16)
    actual = model.score(
        documents(spark, [(n, _make_example(n)[0]) for n in range(500, 700)])
    ).collect()
    assert (
        np.mean([(row.score >= 0.3) == _make_example(row.doc_id)[1] for row in actual])
        >= 0.98
    )


def test_scores_match_brute_force_knn(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, f"{_make_example(n)[0]} {_make_example(n + 4)[0]}")
            for n in range(600, 1_500)
        ),
    ]
    actual = model.score(documents(spark, rows, clashing=True), neighbours=60).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(rows)
    assert_extra_columns_preserved(actual, "score")
    for row in actual:
        if not WORD.search(row.text or ""):
            assert row.score == 0
            continue
        similarities = (
            model.vectors
            @ embed(term_counts(pa.array([row.text])), model.projection)[0]
        )
        nearest = [
            index for index in np.argsort(-similarities)[:60] if similarities[index] > 0
        ]
        assert row.score == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest]), abs=1e-8
        )
    assert len({row.score for row in actual}) > 100


def test_knn_vote_includes_ties_and_ignores_negative_similarities():
    vectors = np.array([[1.0, 0], [1, 0], [1, 0], [0.6, 0.8]])
    train_labels = np.array([1.0, 0, 0, 1])
    assert knn_vote(
        np.array([[1.0, 0], [-1, 0]]), vectors, train_labels, 1
    ) == pytest.approx([1 / 3, 0.5])


def test_deduplicates_examples_by_text(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, "a"),
            (4, "b"),
            (5, "c"),
            (None, "d"),
            (6, None),
            (7, "e"),
        ],
    )
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (3, 1),
            (4, None),
            (5, 7),
            (None, 1),
            (6, 0),
            (7, 0),
            (7, 1),
            (8, 1),
        ],
    )
    assert to_sorted_tuples(
        LabelledExamples.of(docs, labels_df).texts().select("text", "label").collect()
    ) == [("", 0), ("a", 0), ("e", 1)]


def test_score_is_neutral_without_training_data(spark):
    model = QualityModel.fit(
        LabelledExamples.of(documents(spark, []), labels(spark, []))
    )
    assert to_sorted_tuples(
        model.score(documents(spark, [(1, "words"), (2, None)])).collect()
    ) == [(1, "words", 0.5), (2, None, 0.0)]
    assert model.score(documents(spark, [])).collect() == []
