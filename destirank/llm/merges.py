"""Vectorized byte-pair encoding (BPE) for tokenizers with an end-of-word suffix."""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Matches words that need no normalization beyond lowercasing and contain no contraction or added token: printable
# ASCII except ' and <, and precomposed Latin, Greek and Cyrillic letters.
SIMPLE_WORD_PATTERN = r"^[!-&(-;=-~À-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ]+$"

# Words are split into pre-tokens (letter runs, punctuation runs and single digits), each merged independently.
_LETTER, _DIGIT, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _MARK
        )
        for byte in range(256)
    ],
    np.int8,
)

# Larger than any token id, and odd, so that pairs packed into one integer distribute well in a hash table.
_PAIR_STRIDE = 0x9E3779B1
_POSITION_BITS = 32
_NO_RANK = 2**31 - 1
_MERGED_AWAY = -1


def _byte_symbols() -> list[str]:
    """Return the byte-level alphabet: visible Latin-1 characters map to themselves, the rest to code points from 256."""
    invisible_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


class MergeTable(NamedTuple):
    """BPE lookup tables.

    `inner` and `final` map each byte to its token id inside and at the end of a pre-token. `pairs` and `results`
    hold the mergeable id pairs and their merged ids, in rank order.
    """

    inner: np.ndarray
    final: np.ndarray
    pairs: pd.Index
    results: np.ndarray

    @classmethod
    def of(cls, model: dict) -> Self | None:
        """Build the table from the `model` section of a tokenizer file.

        Return None unless the model is plain BPE that covers all bytes and has an end-of-word suffix.
        """
        end_suffix = model.get("end_of_word_suffix")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if end_suffix != "</w>" or any(map(model.get, unsupported_options)):
            return None
        vocab = model["vocab"]
        inner, final = (
            [vocab.get(symbol + suffix) for symbol in _byte_symbols()]
            for suffix in ("", end_suffix)
        )
        if None in inner + final:
            return None
        all_merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        # Drop pairs whose left token ends a pre-token, so concatenated pre-tokens never merge across boundaries.
        merges = [
            (left, right) for left, right in all_merges if not left.endswith(end_suffix)
        ]
        pairs = pd.Index(
            [vocab[left] * _PAIR_STRIDE + vocab[right] for left, right in merges],
            dtype=np.int64,
        )
        merged_ids = np.array([vocab[left + right] for left, right in merges], np.int64)
        return (
            cls(np.array(inner), np.array(final), pairs, merged_ids)
            if pairs.is_unique
            else None
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. All `words` must match `SIMPLE_WORD_PATTERN`."""
        if not len(words):
            return pa.array([], pa.binary())
        _, offsets_buffer, data_buffer = pc.utf8_lower(words).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
        data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
        byte_classes = _BYTE_CLASSES.take(data)
        is_pretoken_end = np.append(byte_classes[:-1] != byte_classes[1:], True) | (
            byte_classes == _DIGIT
        )
        is_pretoken_end[offsets[1:] - 1] = True
        ends = np.flatnonzero(is_pretoken_end)
        symbols = self.inner.take(data)
        symbols[ends] = self.final.take(data.take(ends))
        self._merge(symbols, np.append(0, ends[:-1] + 1))

        token_positions = np.flatnonzero(symbols != _MERGED_AWAY)
        ids = symbols.take(token_positions).astype("<u4")
        id_offsets = (np.searchsorted(token_positions, offsets) * ids.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(id_offsets), pa.py_buffer(ids)]
        )

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        """Apply merges in place. Each iteration merges the leftmost lowest-rank pair of every active pre-token."""

        def compute_priorities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get_indexer(
                symbols.take(left) * _PAIR_STRIDE + symbols.take(right)
            )
            return (ranks & _NO_RANK) << _POSITION_BITS | left

        positions = np.arange(len(symbols))
        prev_positions = np.roll(positions, 1)
        next_positions = np.roll(positions, -1)
        priorities = compute_priorities(positions, next_positions)
        no_merge = _NO_RANK << _POSITION_BITS
        while len(starts):
            best = np.minimum.reduceat(priorities, starts)
            active = np.flatnonzero(best < no_merge)
            starts = starts.take(active)
            best = best.take(active)
            left = best & (2**_POSITION_BITS - 1)
            right = next_positions.take(left)
            previous = prev_positions.take(left)
            following = next_positions.take(right)
            symbols[left], symbols[right] = (
                self.results.take(best >> _POSITION_BITS),
                _MERGED_AWAY,
            )
            next_positions[left], prev_positions[following] = following, left
            priorities[previous], priorities[left], priorities[right] = (
                compute_priorities(previous, left),
                compute_priorities(left, following),
                no_merge,
            )
