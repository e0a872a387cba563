"""Document quality scoring with k-nearest neighbours over latent semantic analysis (LSA) embeddings."""

import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from destirank.functions.columns import quoted_col
from destirank.llm.documents import LabelledExamples
from destirank.llm.texts import (
    WordBatch,
    as_bytes,
    concat_text_bytes,
    map_texts,
    to_numpy,
)
from destirank.runtime.arrays import chunks, to_lists, to_matrix

# Hash words and word-form features into separate ranges, so the many words cannot collide with the few forms.
_WORD_TERMS = _FORM_TERMS = 1024
_NUM_TERMS = _WORD_TERMS + _FORM_TERMS
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 6
_TIE_TOLERANCE = 1e-9

# Shape code per byte: ASCII punctuation maps to itself, digits to "0", and letters and non-ASCII bytes to 0.
_BYTE_SHAPE_CODES = np.array(
    [
        48 if chr(byte).isdigit() else 0 if chr(byte).isalpha() else byte
        for byte in range(128)
    ]
    + [0] * 128
)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's case and the shape codes of its first and last bytes as one integer."""
    data, offsets = concat_text_bytes(vocabulary)
    data = np.append(data, 0)
    case = to_numpy(pc.utf8_is_lower(vocabulary)) + 2 * to_numpy(
        pc.utf8_is_upper(vocabulary)
    )
    return (
        _BYTE_SHAPE_CODES[data[offsets[:-1]]] * 128
        + _BYTE_SHAPE_CODES[data[offsets[1:] - 1]]
    ) * 4 + case


def term_counts(texts: pa.Array) -> np.ndarray:
    """Build the hashed document-term matrix. Each word contributes a word term and a word-form term.

    The form encodes case, punctuation, whether the word repeats the previous one, and whether that bigram occurs
    elsewhere in the text. These features separate low-quality text from prose better than vocabulary does.
    """
    words = WordBatch.of(texts)
    hashes = np.fromiter(
        map(zlib.crc32, as_bytes(pc.utf8_lower(words.vocabulary))),
        np.int64,
        len(words.vocabulary),
    )
    radix = len(words.vocabulary) + 1
    prev_codes = np.where(
        np.diff(words.owners, prepend=-1) == 0, np.roll(words.codes, 1), radix - 1
    )
    bigram_ids = to_numpy(
        pa.array((words.owners * radix + prev_codes) * radix + words.codes)
        .dictionary_encode()
        .indices
    )
    forms = (
        _word_shapes(words.vocabulary)[words.codes] * 4
        + 2 * (prev_codes == words.codes)
        + (np.bincount(bigram_ids)[bigram_ids] > 1)
    )
    terms = np.r_[
        hashes[words.codes] % _WORD_TERMS,
        _WORD_TERMS + (forms * 0x9E3779B1 >> 22) % _FORM_TERMS,
    ]
    counts = np.bincount(
        np.tile(words.owners, 2) * _NUM_TERMS + terms, minlength=len(texts) * _NUM_TERMS
    )
    return counts.reshape(len(texts), _NUM_TERMS).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _randomized_svd(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T


def embed(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project term counts to unit vectors in the latent space. Texts with no words map to the zero vector."""
    return _normalize_rows(np.sqrt(counts) @ projection)


def knn_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each query's nearest `vectors`, or 0.5 if none is similar."""
    scores = np.full(len(queries), 0.5)
    if not len(vectors):
        return scores
    kth = max(len(vectors) - neighbours, 0)
    for block in chunks(len(queries), _BLOCK_ROWS):
        similarities = queries[block] @ vectors.T
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        similarities *= similarities >= cutoff
        total_weight = similarities.sum(axis=1)
        np.divide(
            similarities @ labels,
            total_weight,
            out=scores[block],
            where=total_weight > 0,
        )
    # Floating-point error varies between blocks, so round to give identical texts identical scores.
    return scores.round(9)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN quality classifier. `projection` maps term counts to the latent space of the labelled `vectors`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls, examples: LabelledExamples, dimensions: int = 48, max_examples: int = 4_000
    ) -> Self:
        """Fit a truncated SVD on the TF-IDF vectors of up to `max_examples` texts, which also form the k-NN index.

        `max_examples` and `dimensions` determine the broadcast size: 2.4 MB by default.
        """
        counts_col = map_texts(
            lambda texts: to_lists(term_counts(texts)), "array<float>", "text"
        ).alias("counts")
        sample = (
            examples.texts(max_examples)
            .select("hash", "label", counts_col)
            .toArrow()
            .sort_by("hash")
        )
        counts = to_matrix(sample["counts"], _NUM_TERMS)
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        components = _randomized_svd(
            _normalize_rows(np.sqrt(counts) * idf.astype(np.float32)), dimensions
        )
        projection = idf[:, None] * components
        return cls(
            projection,
            embed(counts, projection),
            sample["label"].to_numpy().astype(float),
        )

    def score(
        self,
        docs: DataFrame,
        neighbours: int = 9,
        text_col: str = "text",
        output_col: str = "score",
    ) -> DataFrame:
        """Add `output_col`, the similarity-weighted fraction (0 to 1) of a text's nearest examples with label 1.

        Every text, regardless of length, is compared with every example. All ties for the k-th neighbour are included.
        Null texts and texts with no words score 0; texts with no similar example score 0.5. Rows are scored
        independently, and an existing `output_col` is overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            projection, vectors, labels = broadcast_model.value
            counts = term_counts(texts)
            return pa.array(
                knn_vote(embed(counts, projection), vectors, labels, neighbours)
                * counts.any(axis=1)
            )

        return docs.withColumn(
            output_col, map_texts(score_batch, "double", quoted_col(text_col))
        )
