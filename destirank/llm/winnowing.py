"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003), as SQL expressions that need no shuffle."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col, fill_null
from destirank.llm.expressions import let

# Kana and Han are written without spaces, so each character is tokenized as a word.
_WORD_PATTERN = r"[^\s\p{Punct}぀-鿿]+|[぀-鿿]"

Combine = Callable[[Column, Column, int], Column]


def _reduce_windows(values: Column, width: int, combine: Combine) -> Column:
    """Reduce the sliding window of `width` values starting at each position, in about log2(width) passes.

    `combine(left, right, n)` merges the aggregate of a span with that of the next n values. `right` is null past
    the end of the array.
    """

    def merge_spans(left: Column, right: Column, left_width: int) -> Column:
        shifted = F.slice(right, left_width + 1, F.size(right))
        return F.zip_with(
            left,
            shifted,
            lambda first, second: combine(first, second, width - left_width),
        )

    if width == 1:
        return values
    if width % 2:
        return merge_spans(
            _reduce_windows(values, width - 1, combine), values, width - 1
        )
    return let(
        _reduce_windows(values, width // 2, combine),
        lambda halves: merge_spans(halves, halves, width // 2),
    )


def _reduce_full_windows(values: Column, width: int, combine: Combine) -> Column:
    """Reduce each full sliding window, or the whole array if it is shorter than `width`."""
    return let(
        values,
        lambda arr: F.slice(
            _reduce_windows(arr, width, combine),
            1,
            _at_least_one(F.size(arr) - width + 1),
        ),
    )


def _at_least_one(value: Column) -> Column:
    return F.greatest(value, F.lit(1))


def _roll_hash(earlier: Column, later: Column, steps: int) -> Column:
    """Extend the cyclic polynomial hash `earlier` by `steps` words whose combined hash is `later`."""
    rotated = F.shiftleft(earlier, steps).bitwiseOR(
        F.shiftrightunsigned(earlier, 64 - steps)
    )
    return rotated.bitwiseXOR(fill_null(later, 0))


@dataclass(frozen=True)
class Winnowing:
    """Hashes n-grams of `gram_words` words and selects the minimum of every `window` consecutive hashes.

    Texts that share `window + gram_words - 1` consecutive words are guaranteed to share a selected hash, whose
    positions locate the overlap. Case, whitespace and ASCII punctuation are ignored.
    """

    gram_words: int = 5
    window: int = 8

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected (hash, position) pairs in text order. Positions are zero-based word offsets.

        Ties within a window go to the rightmost hash. A text shorter than one n-gram is padded with zero hashes,
        and a text shorter than one window uses a single partial window. Null texts and texts without words have
        an empty fingerprint. Runtime is linear in the text length.
        """
        words = F.regexp_extract_all(
            F.lower(fill_null(text, "")), F.lit(_WORD_PATTERN), 0
        )
        return let(
            _reduce_full_windows(
                F.transform(words, lambda word: F.xxhash64(word)),
                self.gram_words,
                _roll_hash,
            ),
            self._select,
        )

    def _select(self, hashes: Column) -> Column:
        def argmin(left: Column, right: Column, _: int) -> Column:
            return F.when(F.get(hashes, right) <= F.get(hashes, left), right).otherwise(
                left
            )

        min_positions = _reduce_full_windows(
            F.transform(hashes, lambda _, pos: pos), self.window, argmin
        )
        return F.transform(
            F.array_distinct(min_positions),
            lambda pos: F.struct(
                F.get(hashes, pos).alias("hash"), pos.alias("position")
            ),
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return fill_null(F.try_divide(F.size(intersection), F.size(union)), 1.0)


def matches(left: Column, right: Column) -> Column:
    """Return the first `left` and `right` position of each hash in both fingerprints, ordered by left position.

    Sorting the fingerprints together makes those two entries adjacent. Repeated hashes never produce extra pairs.
    """

    def tag_entries(fingerprint: Column, sign: int) -> Column:
        return F.transform(
            fingerprint,
            lambda entry: F.struct(
                entry.hash, (sign * (entry.position + 1)).alias("place")
            ),
        )

    def match_adjacent(first: Column, second: Column) -> Column:
        positions = F.struct(
            (-first.place - 1).alias("left"), (second.place - 1).alias("right")
        )
        return F.when(
            (first.hash == second.hash) & (first.place < 0) & (second.place > 0),
            positions,
        )

    merged = F.sort_array(F.concat(tag_entries(left, -1), tag_entries(right, 1)))
    pairs = let(
        merged,
        lambda arr: F.zip_with(arr, F.slice(arr, 2, F.size(arr)), match_adjacent),
    )
    return F.sort_array(F.array_compact(pairs))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated `hash:position` pairs, with hashes in hexadecimal."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(
            F.hex(entry.hash), F.lit(":"), entry.position.cast("string")
        ),
    )
    return F.array_join(entries, ",")


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    method: Winnowing = Winnowing(),
    text_col: str = "text",
) -> DataFrame:
    """Add `fingerprint`, plus `<name>_fingerprint` and `near_<name>` for each (name, text column) in `compare_with`.

    Rows are processed independently, so duplicates and empty tables need no special handling. Existing columns
    with the same names are overwritten.
    """
    compare_cols = compare_with or {}
    source_cols = {
        "fingerprint": text_col,
        **{f"{name}_fingerprint": col for name, col in compare_cols.items()},
    }
    fingerprints_df = docs.withColumns(
        {name: method.fingerprint(quoted_col(col)) for name, col in source_cols.items()}
    )
    return fingerprints_df.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                F.col("fingerprint"), quoted_col(f"{name}_fingerprint")
            )
            for name in compare_cols
        }
    )
