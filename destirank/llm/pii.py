"""PII detection and masking using weak supervision, without hand-labelled spans.

Labeling functions vote on every candidate span in the corpus, and Spark counts the vote patterns.
Expectation-maximization estimates each function's accuracy from their agreement. The resulting soft labels train
a logistic regression classifier, which selects the spans to add to those matched by the base patterns.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col
from destirank.llm.documents import unused_column_name
from destirank.llm.pii_labelers import (
    BASE_KINDS,
    FEATURE_SLOTS,
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from destirank.llm.texts import flat_map_texts, map_texts
from destirank.runtime.arrays import to_matrix
from destirank.runtime.scratch import materialize

# The initial values also act as priors with a pseudo-count of `_PRIOR_SPANS`, stabilizing estimates on small corpora.
_INITIAL_ACCURACY = 0.8
_INITIAL_CLASS_PRIOR = 0.4
_PRIOR_SPANS = 10

# Labeling functions are assumed to beat chance; otherwise flipping every label would fit equally well. Class priors
# stay below 0.5 so a span needs evidence to count as PII, but high enough that evidence can outweigh the prior.
_ACCURACY_RANGE = (0.6, 0.99)
_CLASS_PRIOR_RANGE = (0.2, 0.4)

_MAX_STEPS = 300
_PENALTY = 0.05

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """Accuracy of each labeling function when it votes (`reliability`) and the PII class prior per kind (`share`)."""

    reliability: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit by expectation-maximization over vote patterns, weighted by `counts`."""
        model = cls(
            np.full(votes.shape[1], _INITIAL_ACCURACY),
            np.full(len(KINDS), _INITIAL_CLASS_PRIOR),
        )
        n_votes = counts @ (votes != 0)
        n_candidates = np.bincount(kinds, counts, len(KINDS))
        for _ in range(_MAX_STEPS):
            expected_pii = counts * model.posterior(kinds, votes)
            expected_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (
                votes < 0
            )
            accuracy = (expected_correct + _PRIOR_SPANS * _INITIAL_ACCURACY) / (
                n_votes + _PRIOR_SPANS
            )
            class_prior = (
                np.bincount(kinds, expected_pii, len(KINDS))
                + _PRIOR_SPANS * _INITIAL_CLASS_PRIOR
            ) / (n_candidates + _PRIOR_SPANS)
            model = cls(
                accuracy.clip(*_ACCURACY_RANGE), class_prior.clip(*_CLASS_PRIOR_RANGE)
            )
        return model

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(_logit(self.share)[kinds] + votes @ _logit(self.reliability))


def _fit_classifier(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights to soft `targets` with AdaGrad. Each row lists its active feature indices."""
    feature_ids, inverse = np.unique(features, return_inverse=True)
    weights = np.zeros(len(feature_ids))
    squared_gradient_sum = np.full(len(feature_ids), 1e-9)
    for _ in range(_MAX_STEPS):
        errors = _sigmoid(weights[inverse].sum(axis=1)) - targets
        gradient = (
            np.bincount(
                inverse.ravel(), np.repeat(errors, inverse.shape[1]), len(feature_ids)
            )
            + _PENALTY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= 0.2 * gradient / np.sqrt(squared_gradient_sum)
    return np.bincount(feature_ids, weights, FEATURE_SLOTS)


def _featurize_candidates(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    rows = [
        {"kind": span.kind, "votes": span.votes, "features": span.features}
        for span in find_candidates(texts)
    ]
    int_list_type = pa.list_(pa.int32())
    yield pa.RecordBatch.from_pylist(
        rows,
        pa.schema(
            {"kind": pa.int32(), "votes": int_list_type, "features": int_list_type}
        ),
    )


def _drop_nested_spans(spans: Iterable[Candidate]) -> list[Candidate]:
    """Sort spans by start and drop those contained in an earlier span. Base spans are always kept."""
    retained_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.kind < len(BASE_KINDS) or span.end > max_end:
            retained_spans.append(span)
            max_end = max(max_end, span.end)
    return retained_spans


def _mask_spans(text: str, spans: Iterable[Candidate]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{KINDS[span.kind].name.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


@dataclass(frozen=True)
class PersonalDataModel:
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, examples_per_pattern: int = 200, text: str = "text"
    ) -> Self:
        """Fit the label model on all candidate spans in `docs`, then train the classifier.

        The classifier trains on about `examples_per_pattern` distinct spans per kind and vote pattern. There are
        only about two thousand such patterns, regardless of corpus size. If `docs` has no candidates, the model
        detects only base spans.
        """
        spans = flat_map_texts(
            docs,
            _featurize_candidates,
            "kind int, votes array<int>, features array<int>",
            quoted_col(text),
        )
        distinct_spans = materialize(spans.groupBy("kind", "votes", "features").count())
        patterns = materialize(
            distinct_spans.groupBy("kind", "votes").agg(
                F.sum("count").alias("spans"), F.count("*").alias("different")
            )
        )
        is_sampled = F.pmod(F.xxhash64("features"), "different") < examples_per_pattern
        sample = (
            distinct_spans.join(F.broadcast(patterns), ["kind", "votes"])
            .filter(is_sampled)
            .toArrow()
        )
        pattern_counts = patterns.toArrow()

        def get_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return table["kind"].to_numpy(), to_matrix(table["votes"], len(LABELERS))

        label_model = LabelModel.fit(
            *get_kinds_and_votes(pattern_counts), pattern_counts["spans"].to_numpy()
        )
        if not len(sample):
            return cls(label_model, np.zeros(FEATURE_SLOTS))
        return cls(
            label_model,
            _fit_classifier(
                to_matrix(sample["features"]),
                label_model.posterior(*get_kinds_and_votes(sample)),
            ),
        )

    def _accepted(self, texts: pa.Array) -> list[list[Candidate]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for span in find_candidates(texts):
            if span.kind < len(BASE_KINDS) or self.weights[span.features].sum() > 0:
                spans_by_row[span.row].append(span)
        return [_drop_nested_spans(spans) for spans in spans_by_row]

    def find(
        self, docs: DataFrame, text: str = "text", output: str = "spans"
    ) -> DataFrame:
        """Add an `output` column with the (kind, start, end) of each PII span, sorted in `KINDS` order, then by start.

        Offsets are in code points. Texts are never truncated, and null or empty texts have no spans. Base spans of
        different kinds may overlap; a classifier-added span nested in another span is dropped. Rows are processed
        independently, and an existing `output` column is replaced.
        """

        def detect_batch(texts: pa.Array) -> pa.Array:
            spans_by_row = [
                [(KINDS[s.kind].name, s.start, s.end) for s in sorted(spans)]
                for spans in self._accepted(texts)
            ]
            return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

        return docs.withColumn(
            output,
            map_texts(
                detect_batch,
                "array<struct<kind:string,start:int,end:int>>",
                quoted_col(text),
            ),
        )

    def mask(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span detected by `find` with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans share one placeholder. Null texts stay null. No rows are dropped and no other columns change.
        """

        def mask_batch(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts, self._accepted(texts), strict=True)
            return pa.array(
                [
                    _mask_spans(value.as_py(), spans) if spans else None
                    for value, spans in texts_with_spans
                ],
                pa.string(),
            )

        temp_col = unused_column_name(docs, "masked")
        masked_docs = docs.withColumn(
            temp_col, map_texts(mask_batch, "string", quoted_col(text))
        )
        return masked_docs.withColumn(
            text, F.coalesce(temp_col, quoted_col(text))
        ).drop(temp_col)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
