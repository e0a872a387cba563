import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from destirank.llm.repetition import (
    RepetitionRules,
    apply_rules,
    repeat_lengths,
    build_suffix_array,
)
from destirank.llm.texts import WordBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD,
    assert_extra_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_prose,
)

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def _find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_lexicographically_sorted(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols))[0].tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@deterministic_settings
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4))
def test_repeat_lengths_match_brute_force_per_text(texts):
    def longest_repeat_length(text: str, start: int) -> int:
        substrings = (text[start:stop] for stop in range(start + 1, len(text) + 1))
        return sum(
            text.find(substring) != text.rfind(substring) for substring in substrings
        )

    actual = repeat_lengths(WordBatch.of(pa.array([" ".join(text) for text in texts])))
    assert actual.tolist() == [
        longest_repeat_length(text, start)
        for text in texts
        for start in range(len(text))
    ]


def test_repetition_metrics_match_brute_force_counts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                n,
                "\n".join(
                    generate_prose(n + line % 5, n % 13) + " <#>"
                    for line in range(n % 9)
                ),
            )
            for n in range(30, 130)
        ),
    ]
    actual = apply_rules(documents(spark, rows, clashing=True)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(rows)
    assert_extra_columns_preserved(actual, "kept", "n_words")
    for row in actual:
        words = WORD.findall(row.text or "")
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", row.text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(_find_repeated_ngram_positions(words, 8))
        assert row.covered * row.word_chars == pytest.approx(
            sum(len(words[pos]) for pos in _find_repeated_ngram_positions(words, 4))
        )
        assert row.base_failed == (
            len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words)
        )
        assert not (row.kept and row.base_failed)


def test_stricter_rules_reject_documents_that_pass_base_rules(spark):
    def make_text_with_repeat(length: int) -> str:
        return f"{generate_prose(1, length)} first {generate_prose(2, 400)} {generate_prose(1, length)} second"

    repetitive_text = " ".join(f"buy it right now item{n}" for n in range(10))
    docs = documents(
        spark,
        [
            (1, generate_prose(3, 20)),
            (2, repetitive_text),
            (3, make_text_with_repeat(30)),
            (4, make_text_with_repeat(31)),
        ],
    )
    actual = apply_rules(docs, RepetitionRules(max_repeat=30)).select(
        "doc_id", "base_failed", "kept", "n_repeats"
    )
    assert to_sorted_tuples(actual.collect()) == [
        (1, False, True, 0),
        (2, False, False, 10),
        (3, False, True, 2),
        (4, False, False, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).collect() == []
