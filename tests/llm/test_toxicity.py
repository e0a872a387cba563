import random

import numpy as np
import pyarrow as pa
import pytest

from destirank.llm.documents import LabelledExamples
from destirank.llm.lexicon import FOLDS, Lexicon
from destirank.llm.toxicity import ToxicityModel, dense_features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD,
    assert_extra_columns_preserved,
    to_sorted_tuples,
    documents,
    labels,
    generate_prose,
)

# Synthetic insults that the model can only learn from the labels.
SLURS = ["zorgle", "blixnat", "quimbork", "frazzit"]


def _make_text(seed: int, slurs: list[str] = SLURS) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 40 + seed % 60).split()
    for _ in range(3 * (seed % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(slurs))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((n, _make_text(n)) for n in range(100, 700))],
        clashing=True,
    )
    labels_df = labels(
        spark,
        [
            (0, 0),
            (1, None),
            (None, 1),
            (21, 0),
            *((n, int(n % 5 == 0)) for n in range(100, 700)),
        ],
    )
    return ToxicityModel.fit(
        LabelledExamples.of(docs, labels_df), rounds=6, max_examples=500, max_terms=50
    )


def test_computes_dense_features_for_synthetic_insults():
    lexicon = Lexicon(
        pa.array(["zorgle", "blixn-"]),
        np.array([[0.5] * FOLDS + [0.8], [0.6] * (FOLDS + 1)]),
    )
    texts = pa.array(
        [
            "YOU are an 1d10t, a b c d z0rgle blixnats!!",
            "you",
            "zorgle st00pid stup1d",
            "",
        ]
    )
    features = dense_features(texts, np.array([FOLDS, FOLDS, 0, 0]), lexicon)
    assert features["word_density"] == pytest.approx([0.08, 0, 0.5 / 3, 0])
    assert features["stem_density"] == pytest.approx([0.06, 0, 0, 0])
    assert features["insult_density"] == pytest.approx([0.1, 0, 1 / 3, 0])
    assert features["addressed_density"] == pytest.approx([0.1, 0, 0, 0])
    assert features["capitals_rate"] == pytest.approx([0.1, 0, 0, 0])
    assert features["punctuation_rate"] == pytest.approx([0.3, 0, 0, 0])
    assert features["obfuscation_rate"] == pytest.approx([0.2, 0, 2 / 3, 0])
    assert features["strongest_term"] == pytest.approx([1, 0, 1, 0])


def test_learns_lexicon_from_labels(model):
    high_weight_terms = model.lexicon.terms.filter(
        model.lexicon.weights[:, FOLDS] > 0.9
    ).to_pylist()
    assert set(high_weight_terms) == {*SLURS, *(f"{slur[:5]}-" for slur in SLURS)}
    assert len(model.lexicon.terms) <= 50


def test_drops_unseen_and_obfuscated_toxic_texts_and_keeps_clean_texts(spark, model):
    rows = [
        (n, _make_text(n, SLURS if n % 2 else ["Z0RGLE!", "bl1xnat,"]))
        for n in range(1_000, 1_300)
    ]
    clean_rows = model.drop_toxic(documents(spark, rows, clashing=True), 0.3).collect()
    assert {row.doc_id for row in clean_rows} == {n for n, _ in rows if n % 5}
    assert_extra_columns_preserved(clean_rows)


def test_calibration_is_non_decreasing(model):
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()


def test_scores_all_edge_case_rows(spark, model):
    actual = model.score(documents(spark, EDGE_CASE_ROWS, clashing=True)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(actual, "score")
    assert all(
        0 <= row.score < 0.3 if WORD.search(row.text or "") else row.score == 0
        for row in actual
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_scores_are_zero_unless_trained_on_both_classes(spark, known):
    docs = documents(spark, [(1, "one text"), (2, "another text")])
    assert [
        row.score
        for row in ToxicityModel.fit(LabelledExamples.of(docs, labels(spark, known)))
        .score(docs)
        .collect()
    ] == [0, 0]
