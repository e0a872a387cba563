"""Quality rules that reject short and repetitive documents. Repeats are detected with a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col, fill_null
from destirank.llm.documents import with_struct_fields
from destirank.llm.expressions import has_word, let
from destirank.llm.texts import WordBatch, map_texts, to_struct

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRICS_SCHEMA = "n_words long, word_chars long, n_repeat_words long, n_repeats long, longest_repeat long, covered double"


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds for a document. Lengths are in words.

    The base rules require at least `min_words` words, with at most `max_window_percent` percent of them in repeated
    n-grams of length `window_words`. The additional rules check maximal repeats of at least `min_repeat` words:
    they may cover at most a `max_covered` fraction of word characters, and none may be longer than `max_repeat`.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat: int = 4
    max_covered: float = 0.4
    max_repeat: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and, for each level j, the suffix ranks by their first 2**j symbols.

    The last symbol must be unique. Each prefix-doubling round sorts only the suffixes that are still tied,
    a set that shrinks quickly for prose.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    keys = symbols
    rank = np.zeros(len(symbols), np.int32)
    ranks = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank = rank.copy()
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * len(symbols)
            + rank[suffix_array[tied] + 2 ** len(ranks)]
        )
        ranks.append(rank)
    return suffix_array, ranks


def build_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of adjacent suffixes in `suffix_array`."""
    left = suffix_array[:-1]
    right = suffix_array[1:]
    pairs_by_level = [np.arange(len(suffix_array) - 1)]
    for rank in ranks:
        pairs = pairs_by_level[-1]
        pairs_by_level.append(pairs[rank[left[pairs]] == rank[right[pairs]]])
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        pairs = pairs_by_level[level + 1]
        rank = ranks[level]
        lcp[pairs] += (
            rank[left[pairs] + lcp[pairs]] == rank[right[pairs] + lcp[pairs]]
        ) * 2**level
    return lcp


def repeat_lengths(words: WordBatch) -> np.ndarray:
    """For each word, return the length of the longest sequence starting there that repeats within its text.

    This is the depth of the innermost LCP interval containing its suffix. Each text gets its own symbol range
    and end sentinel, so the whole batch can share one suffix array.
    """
    radix = len(words.vocabulary) + 1
    text_indices = np.arange(words.n_texts)
    symbols = np.insert(
        words.owners * radix + words.codes + 1,
        np.cumsum(words.total()),
        text_indices * radix,
    )
    suffix_array, ranks = build_suffix_array(symbols)
    lcp = np.pad(build_lcp_array(suffix_array, ranks), 1)
    depth = np.maximum(lcp[:-1], lcp[1:])[ranks[-1]]
    return depth[np.arange(len(words.codes)) + words.owners]


def _span_coverage_mask(is_start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any span that begins where `is_start` is true."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate((positions + lengths) * is_start) > positions


def _compute_repetition_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = WordBatch.of(texts)
    lengths = repeat_lengths(words)
    char_counts = words.each(pc.utf8_length(words.vocabulary))
    # A repeat one word shorter than the previous one is just its suffix, so it is not maximal.
    is_maximal = np.diff(lengths, prepend=0) >= 0
    is_repeat_start = is_maximal & (lengths >= rules.min_repeat)
    word_chars = words.total(char_counts)
    return to_struct(
        n_words=words.total(),
        word_chars=word_chars.astype(np.int64),
        n_repeat_words=words.total(
            _span_coverage_mask(is_maximal & (lengths >= rules.window_words), lengths)
        ).astype(np.int64),
        n_repeats=words.total(is_repeat_start).astype(np.int64),
        longest_repeat=words.largest(lengths),
        covered=words.total(char_counts * _span_coverage_mask(is_repeat_start, lengths))
        / np.maximum(word_chars, 1),
    )


def _repeated_line_count(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def apply_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add full-text metrics and the flags `base_failed` (fails a base rule) and `kept` (passes all rules).

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    one), `n_repeat_words` (words in repeated n-grams), `n_repeats` (maximal repeat spans), `longest_repeat`
    and `covered`. Occurrences of a repeat may overlap, and the first one is counted too. Thresholds are
    inclusive. Null or empty texts get 0 for every metric and fail the length check. Rows are processed
    independently, and existing columns with these names are overwritten.
    """
    text = fill_null(quoted_col(text_col), "")
    metrics_df = with_struct_fields(
        docs,
        map_texts(
            lambda texts: _compute_repetition_metrics(texts, rules),
            _METRICS_SCHEMA,
            quoted_col(text_col),
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    within_limits = (F.col("covered") <= rules.max_covered) & (
        F.col("longest_repeat") <= rules.max_repeat
    )
    return metrics_df.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("bigint"),
            "n_dup_lines": _repeated_line_count(text).cast("bigint"),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )
