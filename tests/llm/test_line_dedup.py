import random
import re

import pytest
import xxhash

from destirank.llm import line_dedup
from destirank.llm.line_dedup import drop_repeated_lines
from destirank.runtime.bounded import MAX_BROADCAST_BYTES_KEY
from destirank.runtime.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD,
    assert_extra_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_prose,
)
from tests.support import get_executed_plan


def _is_within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    diff_pos = next(
        (pos for pos, char in enumerate(shorter) if char != longer[pos]), len(shorter)
    )
    return len(longer) - len(shorter) <= 1 and longer[diff_pos + 1 :] in (
        shorter[diff_pos:],
        shorter[diff_pos + 1 :],
    )


def _brute_force_dedup(rows: list[tuple], min_chars: int) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0],
            (xxhash.xxh64_intdigest((row[1] or "").encode(), 42) + 2**63) % 2**64,
        )

    def is_duplicate(line: str, other: str) -> bool:
        return line == other or (
            min(len(line), len(other)) >= min_chars and _is_within_one_edit(line, other)
        )

    seen_lines, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not WORD.search(line) or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            if WORD.search(line):
                seen_lines.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def _add_typos(rng: random.Random, line: str) -> str:
    """Apply up to two random character insertions, deletions or substitutions."""
    for _ in range(rng.randint(0, 2)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_keeps_first_occurrence_of_lines_within_one_edit(spark):
    rows = [
        (2, "Copyright 2018 by the authors\nLe.\n\nCopyright 2019 by the author"),
        (1, "Copyright 2019 by the authors\nLa.\n\nLa."),
        (3, "Copyright 2020 by the authors\nCopyright 2019 by teh authors"),
    ]
    assert to_sorted_tuples(drop_repeated_lines(documents(spark, rows)).collect()) == [
        (1, "Copyright 2019 by the authors\nLa.\n", 1),
        (2, "Le.\n", 2),
        (3, rows[2][1], 0),
    ]


@pytest.mark.parametrize(("min_chars", "broadcast_bytes"), [(2, 2**26), (20, 0)])
def test_dedup_matches_brute_force(spark, settings, min_chars, broadcast_bytes):
    settings({MAX_BROADCAST_BYTES_KEY: broadcast_bytes})
    rng = random.Random(min_chars)
    long_text = generate_prose(20, 40_000)
    originals = [
        "ab",
        "aaaaaaaaaaaaaaaaaaaa",
        "abababababababababababab",
        *(generate_prose(n, n) for n in (1, 4, 5, 30)),
    ]
    edited = [
        (n, "\n".join(_add_typos(rng, rng.choice(originals)) for _ in range(8)))
        for n in range(100, 350)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited,
        (400, f"{long_text[:150_000]}x{long_text[150_000:]}"),
        (401, "the same line\n" * 5_000),
    ]
    actual = drop_repeated_lines(
        documents(spark, rows, clashing=True), min_chars
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.n_removed_lines) for row in actual
    ) == to_sorted_tuples(_brute_force_dedup(rows, min_chars))
    assert_extra_columns_preserved(actual)


def test_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    result = drop_repeated_lines(materialize(documents(spark, [])))
    assert result.collect() == []
    assert plans
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(result)]),
    )
