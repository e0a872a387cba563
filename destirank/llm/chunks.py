"""Split text into content-defined chunks and merge the per-chunk token ids."""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from destirank.llm.texts import concat_text_bytes
from destirank.llm.tokenizer import ID_BYTES

_HASH_WINDOW = 32
_MIN_STITCH_MARGIN = 8

# One pseudo-random number per byte value.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def chunk_digest(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()[:16]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash `h = 2 * h + gear[byte]` at each byte. Only the last 32 bytes affect it."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < _HASH_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def split_chunks(texts: pa.Array, chunk_bytes: int) -> list[list[bytes]]:
    """Split each text into chunks of about `chunk_bytes`, at UTF-8 character boundaries but possibly mid-word.

    A boundary depends on the preceding 64 bytes, so a passage is split the same way in every text that contains it.
    """
    data, offsets = concat_text_bytes(texts)
    cuts = np.flatnonzero(gear_hashes(data)[:-1] < 2**32 // chunk_bytes) + 1
    cuts = cuts[
        cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1] >= _HASH_WINDOW
    ]
    cuts = cuts[
        (np.diff(cuts, prepend=0) >= _HASH_WINDOW) & (data[cuts] & 0xC0 != 0x80)
    ]
    bounds = np.union1d(offsets, cuts)
    content = data.tobytes()
    chunks = [content[start:stop] for start, stop in pairwise(bounds.tolist())]
    return [
        chunks[first:last] for first, last in pairwise(np.searchsorted(bounds, offsets))
    ]


def stitch_chunk_ids(
    chunks: Sequence[bytes],
    encoded: Sequence[bytes],
    encode: Callable[[bytes], bytes],
    min_margin: int,
) -> bytes:
    """Merge per-chunk token ids into the token ids of the full text.

    Chunks are encoded independently, so tokens near a boundary can be wrong. A space-delimited window extending
    at least `min_margin` bytes to each side is re-encoded. The margin doubles until the window's outermost tokens
    match the existing ones, and the window then replaces the old tokens. A window may span entire chunks.
    """
    text = b"".join(chunks)
    offsets = [0, *accumulate(map(len, chunks))]
    ids = bytearray(encoded[0] if chunks else b"")
    next_index = 1
    while next_index < len(chunks):
        boundary = offsets[next_index]
        margin = max(min_margin, _MIN_STITCH_MARGIN)
        while True:
            start = max(text.rfind(b" ", 0, max(boundary - margin, 0)), 0)
            stop = text.find(b" ", boundary + margin)
            stop = len(text) if stop < 0 else stop
            last = bisect_left(offsets, stop, next_index) - 1
            before = encode(text[start:boundary])
            window = encode(text[start:stop])
            after = encode(text[offsets[last] : stop])
            left_matches = start == 0 or (
                ids.endswith(before) and window.startswith(before[:ID_BYTES])
            )
            right_matches = stop == len(text) or (
                encoded[last].startswith(after) and window.endswith(after[-ID_BYTES:])
            )
            if left_matches and right_matches:
                break
            margin *= 2
        ids[len(ids) - len(before) :] = window + encoded[last][len(after) :]
        next_index = last + 1
    return bytes(ids)
