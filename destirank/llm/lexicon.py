"""Learn a lexicon of toxic words and word stems from labelled texts in any language."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from destirank.llm.documents import LabelledExamples
from destirank.llm.texts import WordBatch, flat_map_texts, to_numpy
from destirank.runtime.arrays import to_matrix

FOLDS = 4

_STEM_CHARS = 5
_MAX_TERM_CHARS = 40
_MIN_WEIGHT = 0.4

# Additive smoothing: every term gets this many pseudo-texts at the base toxicity rate, to down-weight rare terms.
_PRIOR_TEXTS = 3

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _EDGE_PUNCTUATION))


def extract_terms(normalized_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return two terms per normalized word: the word with leetspeak decoded, and its stem (a prefix plus a hyphen)."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized_words))
    non_alpha_words = normalized_words.filter(is_non_alpha)
    for leet_char, letter in LEETSPEAK_MAP.items():
        non_alpha_words = pc.replace_substring(non_alpha_words, leet_char, letter)
    words = pc.replace_with_mask(normalized_words, is_non_alpha, non_alpha_words)
    return words, pc.utf8_replace_slice(words, _STEM_CHARS, 2**31, "-")


def example_fold() -> Column:
    return F.pmod("hash", FOLDS)


def _count_terms(
    texts: pa.Array, folds: pa.Array, labels: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's document frequencies per term and fold, for all texts and for toxic texts."""
    words = WordBatch.of(texts)
    for terms in extract_terms(normalize_words(words.vocabulary)):
        encoded = terms.dictionary_encode()
        n_terms = len(encoded.dictionary)
        text_idx, term_idx = np.divmod(
            to_numpy(
                pa.array(words.owners * n_terms + words.each(encoded.indices)).unique()
            ),
            n_terms,
        )
        bin_idx = to_numpy(folds)[text_idx] * n_terms + term_idx
        columns = {"term": encoded.dictionary}
        for name, bins in (
            ("texts", bin_idx),
            ("toxic", bin_idx[to_numpy(labels)[text_idx] == 1]),
        ):
            counts = np.bincount(bins, minlength=FOLDS * n_terms).reshape(
                FOLDS, n_terms
            )
            columns |= {f"{name}_{fold}": counts[fold] for fold in range(FOLDS)}
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1, measuring how far each raises the toxicity rate from the base rate towards 100%.

    Column f of `weights` is fitted with fold f held out, and column `FOLDS` on all examples. Training a classifier
    on the out-of-fold weights avoids target leakage, so it learns how reliable the lexicon is on unseen texts.
    """

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: LabelledExamples, max_terms: int) -> Self:
        """Count terms across all examples and keep the top `max_terms` by weight."""
        base_rate = min(examples.labels.select(F.avg("label")).first()[0] or 0.0, 0.99)
        count_columns = [
            f"{name}_{fold}" for name in ("texts", "toxic") for fold in range(FOLDS)
        ]
        schema = ", ".join(
            ["term string", *(f"{name} bigint" for name in count_columns)]
        )
        partial_counts = flat_map_texts(
            examples.texts(),
            _count_terms,
            schema,
            "text",
            example_fold(),
            F.col("label"),
        )
        counts_by_term = partial_counts.filter(
            F.length("term").between(2, _MAX_TERM_CHARS)
        ).groupBy("term")

        def compute_weight(held_out_fold: int) -> Column:
            train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
            n_texts, n_toxic = (
                sum(F.sum(f"{name}_{fold}") for fold in train_folds)
                for name in ("texts", "toxic")
            )
            lift = (n_toxic - n_texts * base_rate) / (
                (n_texts + _PRIOR_TEXTS) * (1 - base_rate)
            )
            return F.when(lift > _MIN_WEIGHT + 1e-9, lift).otherwise(0.0)

        term_weights = counts_by_term.agg(
            F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights")
        )
        max_weight = F.array_max("weights")
        top_terms = (
            term_weights.filter(max_weight > 0)
            .orderBy(max_weight.desc(), "term")
            .limit(max_terms)
            .toArrow()
        )
        return cls(
            top_terms["term"].combine_chunks(),
            to_matrix(top_terms["weights"], FOLDS + 1),
        )

    def weigh(self, words: WordBatch, terms: pa.Array, folds: np.ndarray) -> np.ndarray:
        """Look up the weight of each word, given the vocabulary's `terms` and the fold of each text."""
        term_idx = words.each(pc.index_in(terms, self.terms).fill_null(-1))
        weights = np.zeros(len(term_idx))
        matches = np.flatnonzero(term_idx >= 0)
        weights[matches] = self.weights[term_idx[matches], folds[words.owners[matches]]]
        return weights
