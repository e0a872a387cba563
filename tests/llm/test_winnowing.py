import re
import string

import pytest
import xxhash

from destirank.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    matches,
    format_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_prose,
)
from tests.support import get_executed_plan

_WORD = re.compile(rf"[^\s{re.escape(string.punctuation)}぀-鿿]+|[぀-鿿]", re.ASCII)


def _rotate_left(value: int, n_bits: int) -> int:
    return (value << n_bits | value >> 64 - n_bits) % 2**64


def _winnow(
    text: str | None, ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in _WORD.findall((text or "").lower())
    ]
    rolling_hash, hashes = 0, []
    for pos, word_hash in enumerate(
        word_hashes and word_hashes + [0] * (ngram_size - len(word_hashes))
    ):
        rolling_hash = _rotate_left(rolling_hash, 1) ^ word_hash
        if pos >= ngram_size:
            rolling_hash ^= _rotate_left(word_hashes[pos - ngram_size], ngram_size)
        if pos + 1 >= ngram_size:
            hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    starts = range(max(len(hashes) - window_size + 1, min(len(hashes), 1)))
    selected = {
        min(
            range(len(hashes))[start : start + window_size],
            key=lambda i: (hashes[i], -i),
        )
        for start in starts
    }
    return [(hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize("sizes", [(5, 8), (3, 7), (1, 1)])
def test_fingerprints_match_rightmost_rolling_hash_minima(spark, sizes):
    actual = fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS, clashing=True), method=Winnowing(*sizes)
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(actual, "fingerprint")
    for row in actual:
        assert list(map(tuple, row.fingerprint)) == _winnow(row.text, *sizes)


def test_detects_twelve_word_overlap_at_correct_position(spark):
    pairs = [
        (
            n,
            f"{generate_prose(n, n)} {generate_prose(100 + n, 12)} {generate_prose(200 + n, 30)}",
            generate_prose(100 + n, 12).upper(),
        )
        for n in range(40)
    ]
    df = spark.createDataFrame(pairs, "words_before int, text string, quote string")
    for row in fingerprint_documents(df, {"quote": "quote"}).collect():
        (quote_entry,) = row.quote_fingerprint
        assert (quote_entry.hash, row.words_before + quote_entry.position) in map(
            tuple, row.fingerprint
        )
        assert row.near_quote == 1 / len({entry.hash for entry in row.fingerprint})


def test_matches_returns_first_positions_of_each_shared_hash(spark):
    passage = generate_prose(1, 60)
    pairs = [
        (
            f"{generate_prose(2, 30)} {passage} {passage}",
            f"{generate_prose(3, 7)} {passage}",
        ),
        (generate_prose(4, 50), generate_prose(5, 50)),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    df = fingerprint_documents(
        spark.createDataFrame(pairs, "text string, other string"), {"other": "other"}
    )
    actual = df.withColumn(
        "matches", matches(df.fingerprint, df.other_fingerprint)
    ).collect()
    for row in actual:
        left, right = dict(reversed(row.fingerprint)), dict(
            reversed(row.other_fingerprint)
        )
        assert list(map(tuple, row.matches)) == sorted(
            (left[key], right[key]) for key in left.keys() & right.keys()
        )
    assert {match.left - match.right for match in actual[0].matches} == {23}
    assert actual[1].matches == []


def test_similarity_is_one_for_identical_and_zero_for_unrelated_texts(spark):
    pairs = [
        (generate_prose(1, 50), generate_prose(1, 50)),
        (generate_prose(1, 50), generate_prose(2, 50)),
        (None, ""),
        ("word", None),
    ]
    df = fingerprint_documents(
        spark.createDataFrame(pairs, "text string, other string"), {"other": "other"}
    )
    assert [row.near_other for row in df.collect()] == [1.0, 0.0, 1.0, 0.0]
    formatted = [
        row[0] for row in df.select(format_fingerprint("fingerprint")).collect()
    ]
    assert formatted[2:] == [
        "",
        f"{_rotate_left(xxhash.xxh64_intdigest(b'word', 42), 4):X}:0",
    ]


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark):
    plan = get_executed_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert fingerprint_documents(documents(spark, [])).collect() == []
