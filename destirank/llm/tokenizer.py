"""Tokenizer wrapper, loaded once per worker. Token ids are packed into bytes as little-endian uint32 values."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from destirank.llm.merges import SIMPLE_WORD_PATTERN, MergeTable
from destirank.llm.texts import WordBatch, as_bytes, to_numpy

ID_BYTES = 4
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Maximum number of words in each worker's token id cache, at about 140 bytes per entry.
WORD_CACHE_SIZE = 1_200_000
_MAX_WORD_BYTES = 48

# Config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters (unchanged by NFC), followed by punctuation that cannot start a contraction or added token.
_PLAIN_WORD = re.compile(r'([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&()*,.:;?-]*)')


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _encodes_word_by_word(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


class _WordIdCache(dict):
    """Token id cache for recently seen words. A variant like `Word,` is built from the entries for `word` and `,`.

    Variants are cheap to rebuild, so they are only cached below a third of capacity, which favours common ones.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer, capacity: int):
        self._library = tokenizer
        self._capacity = capacity
        self._merge = tokenizer.model.tokenize
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._as_symbols = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain_match = _PLAIN_WORD.fullmatch(text)
        limit = self._capacity
        if not plain_match:
            ids = pack_ids(self._library.encode(text, add_special_tokens=False).ids)
        elif (letters := plain_match[1].lower()) == text:
            ids = pack_ids(
                [token.id for token in self._merge(text.translate(self._as_symbols))]
            )
        else:
            ids = self[letters.encode()] + self[plain_match[2].encode()]
            limit = self._capacity // 3
        if len(self) >= self._capacity:
            self.clear()
        if len(self) < limit and len(word) <= _MAX_WORD_BYTES:
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes and decodes exactly like the `tokenizers` library, without truncating, padding or adding special tokens."""

    def __init__(
        self, config_json: str, word_by_word: bool, merges: MergeTable | None = None
    ):
        self._merges = merges if word_by_word else None
        self._library = tokenizers.Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._ids_of_word = (
            _WordIdCache(self._library, WORD_CACHE_SIZE).__getitem__
            if word_by_word
            else None
        )
        added_tokens = self._library.get_added_tokens_decoder().values()
        self.longest_added_token = max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )

    def encode(self, text: bytes) -> bytes:
        if self._ids_of_word:
            return b"".join(map(self._ids_of_word, text.split()))
        return pack_ids(
            self._library.encode(text.decode(), add_special_tokens=False).ids
        )

    def encode_many(self, texts: pa.Array) -> list[bytes]:
        """Encode each text. BPE merges run on all distinct simple words in one batch, which is much faster."""
        if self._merges is None or not len(texts):
            return list(map(self.encode, as_bytes(texts)))
        words = WordBatch.of(texts)
        is_short = to_numpy(pc.binary_length(words.vocabulary)) <= _MAX_WORD_BYTES
        is_simple = is_short & to_numpy(
            pc.match_substring_regex(words.vocabulary, SIMPLE_WORD_PATTERN)
        )
        fallback_ids = pa.array(
            map(self.encode, as_bytes(words.vocabulary.filter(~is_simple))), pa.binary()
        )
        encoded = pa.concat_arrays(
            [fallback_ids, self._merges.encode(words.vocabulary.filter(is_simple))]
        )
        indices = (
            np.where(
                is_simple,
                len(fallback_ids) + np.cumsum(is_simple),
                np.cumsum(~is_simple),
            )
            - 1
        )
        ids_by_text = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(words.total())), encoded.take(indices[words.codes])
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids, skip_special_tokens=False)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer file and return a function that loads the tokenizer inside a task.

    Only the driver needs access to the file. `path` defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")
    config = json.loads(config_json)
    tokenizer_args = (config_json, _encodes_word_by_word(config))
    merges = MergeTable.of(config["model"])
    # This package may not be installed on executors, so the broadcast value must not contain its classes.
    broadcast_state = spark.sparkContext.broadcast(
        {"arguments": tokenizer_args, "merges": merges and tuple(merges)}
    )

    def load() -> Tokenizer:
        # Workers keep broadcast values between tasks, so the tokenizer and its word cache are reused.
        state = broadcast_state.value
        if "loaded" not in state:
            state["loaded"] = Tokenizer(
                *state["arguments"], state["merges"] and MergeTable(*state["merges"])
            )
        return state["loaded"]

    return load
