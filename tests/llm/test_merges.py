import json
import pickle
import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from destirank.llm.merges import SIMPLE_WORD_PATTERN, MergeTable
from destirank.llm.tokenizer import Tokenizer, pack_ids, broadcast_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, tokenizer_file

SIMPLE_CHARACTERS = [
    char for char in map(chr, range(0x10000)) if re.fullmatch(SIMPLE_WORD_PATTERN, char)
]


@pytest.fixture(scope="module")
def assert_encoded_as_by_the_library():
    definition = Path(tokenizer_file()).read_text("utf-8")
    hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
    merges = MergeTable.of(json.loads(definition)["model"])
    assert merges is not None
    tokenizer = Tokenizer(definition, word_by_word=True, merges=merges)

    def assert_encodings_match(texts: list[str]) -> None:
        expected = [
            pack_ids(hf_tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert tokenizer.encode_many(pa.array(texts, pa.string())) == expected

    return assert_encodings_match


def test_encodes_simple_characters_in_all_word_positions(
    assert_encoded_as_by_the_library,
):
    assert_encoded_as_by_the_library(
        [f"{c} a{c} {c}A {c * 5} É{c}b .{c}! 1{c}2" for c in SIMPLE_CHARACTERS]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        ["a"],
        ["it"],
        ["it's"],
        [*EDGE_CASE_TEXTS[1:], generate_prose(1, 20_000)],
    ],
)
def test_encodes_edge_case_batches(assert_encoded_as_by_the_library, texts):
    assert_encoded_as_by_the_library(texts)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aaeinstTÉß0 \n.!'<|") | st.text([" ", *SIMPLE_CHARACTERS]) | st.text(),
        max_size=8,
    )
)
def test_encodes_arbitrary_batches(assert_encoded_as_by_the_library, texts):
    assert_encoded_as_by_the_library(texts)


def test_broadcast_does_not_require_package_on_executors():
    spark = Mock()
    broadcast_tokenizer(spark)
    assert b"destirank" not in pickle.dumps(spark.sparkContext.broadcast.call_args.args)


def test_merge_table_is_none_without_end_of_word_suffix():
    assert (
        MergeTable.of(
            json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"))[
                "model"
            ]
        )
        is None
    )
