"""Removing lines that repeat an earlier one exactly or but for one character, in SQL expressions alone.

Lines one edit apart have a variant in common when at most one character is deleted from each. Those variants
are hashed and joined. To spare the variants that cannot match, the same test runs first with coarser deletions:
a line is looked at only if deleting one of its halves leaves what it leaves of another line, and a character is
deleted only if the same holds for the block around it. Neither filter loses a match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col, fill_null
from destirank.llm.documents import (
    document_key,
    join_with_bitmap_filter,
    unused_column_name,
)
from destirank.llm.expressions import has_word, let
from destirank.operators.joins import join_lookup, skew_join
from destirank.runtime.scratch import materialize

MIN_CHARS = 20

# A variant's role is the place of the deleted character if the lines are equally long, or else one of these.
_SHORTER, _LONGER = -1, -2


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256).substr(1, 32))


def _delete_substring(text: Column, start: Column, length: Column | int) -> Column:
    return F.concat(F.left(text, start), F.substr(text, start + length + 1))


def _half_line_blocking_keys(line: Column, n_chars: Column) -> Column:
    """Hashes of either half of a line, cut once for partners of its own or greater length and once for shorter ones."""
    keys = []
    for length in (n_chars, n_chars - 1):
        half = F.shiftright(length, 1)
        keys += [
            F.xxhash64(length, F.left(line, half)),
            F.xxhash64(-length, F.right(line, length - half)),
        ]
    return F.array(*keys)


def _blocks(lines: DataFrame) -> DataFrame:
    """(place, block, rest): blocks of about the square root of the length, and a digest of the line without each.

    A line is cut as it is, and again as the longer partner of a line with one character less, where every block
    in turn takes the surplus character.
    """
    line, start, width, length = (
        F.col(name) for name in ("line", "start", "width", "length")
    )
    framed = lines.withColumn("surplus", F.explode(F.lit([0, 1])))
    framed = framed.withColumn("length", F.length(line) - F.col("surplus"))
    framed = framed.withColumn("width", F.ceil(F.sqrt(length)).cast("int"))
    cut = framed.withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, width)))
    size = F.least(width, length - start) + F.col("surplus")
    rest = _digest(
        F.concat_ws(" ", length, start, _delete_substring(line, start, size))
    )
    return cut.select(
        "place",
        F.substr(line, start + 1, size).alias("block"),
        rest.alias("rest"),
        "surplus",
    )


def _deletion_variants(blocks: DataFrame) -> DataFrame:
    """Every deletion variant as two hashed keys: `offer`, for its own role, and `key`, for that of its partners.

    Thanks to the roles, all lines that offer a key are one edit from all that ask for it. So a line need only
    meet the earliest of them, and no group is ever paired out.
    """
    block = F.col("block")

    def keys(variant: Column, role: Column | int, partner: Column | int) -> Column:
        offer, key = (
            F.xxhash64("rest", variant, F.lit(each)) for each in (role, partner)
        )
        return F.struct(offer.alias("offer"), key.alias("key"))

    def deletions(make: Callable[[Column, Column], Column]) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.length(block) - 1),
            lambda at: make(_delete_substring(block, at, 1), at),
        )

    as_longer = deletions(lambda variant, _: keys(variant, _LONGER, _SHORTER))
    as_it_is = F.array_append(
        deletions(lambda variant, at: keys(variant, at, at)),
        keys(block, _SHORTER, _LONGER),
    )
    variants = F.when(F.col("surplus") == 1, as_longer).otherwise(as_it_is)
    return blocks.select("place", "rest", "block", F.inline(variants))


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` another row has too."""
    shared = materialize(rows.groupBy(key).count().filter("count > 1").select(key))
    return join_lookup(rows, shared, [key], "left_semi")


def _group_line_numbers_by_document(places: DataFrame) -> DataFrame:
    return materialize(
        places.groupBy("place.document").agg(
            F.collect_set("place.number").alias("numbers")
        )
    )


def _select_lines(text: Column, numbers: Callable[[Column], Column]) -> Column:
    return let(
        F.split(text, "\n"),
        lambda lines: F.transform(numbers(lines), lambda number: F.get(lines, number)),
    )


def _find_near_duplicate_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The places of those `distinct` lines that are one edit from an earlier line."""
    suspects = _group_line_numbers_by_document(
        _filter_duplicate_keys(
            distinct.select("place", F.explode("halves").alias("half")), "half"
        )
    )
    fetched = join_with_bitmap_filter(texts, suspects, "document").dropDuplicates(
        ["document"]
    )
    picked = F.arrays_zip(
        "numbers", _select_lines(F.col("text"), lambda _: F.col("numbers"))
    )
    lines = fetched.select("document", F.inline(picked).alias("number", "line"))
    blocks = materialize(
        _blocks(lines.select(F.struct("document", "number").alias("place"), "line"))
    )

    variants = _deletion_variants(materialize(_filter_duplicate_keys(blocks, "rest")))
    earliest = variants.groupBy(F.col("offer").alias("key")).agg(
        F.min(F.struct("place", "rest", "block")).alias("earlier")
    )
    met = skew_join(variants, materialize(earliest), ["key"], "inner").filter(
        "earlier.place < place"
    )
    return met.filter(
        "rest = earlier.rest AND levenshtein(block, earlier.block, 1) >= 0"
    ).select("place")


def find_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(document, numbers): the lines, counted from 0, that `drop_repeated_lines` removes."""
    if min_chars < 2:
        raise ValueError(
            "Any two lines of one character are one edit apart; min_chars must be at least 2."
        )
    texts = docs.select(
        document_key(key, text).alias("document"), quoted_col(text).alias("text")
    )
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line, n_chars = F.col("line"), F.col("n_chars")
    measured = lines.filter(has_word(line)).withColumn("n_chars", F.length(line))
    hashed = materialize(
        measured.select(
            F.struct("document", "number").alias("place"),
            _digest(line).alias("digest"),
            F.when(n_chars >= min_chars, _half_line_blocking_keys(line, n_chars)).alias(
                "halves"
            ),
        )
    )
    distinct = materialize(
        hashed.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.first("halves").alias("halves"),
            F.count("*").alias("copies"),
        )
    )
    originals = distinct.filter("copies > 1").select(
        "digest", F.col("place").alias("original")
    )
    exact = (
        skew_join(hashed, originals, ["digest"], "inner")
        .filter("place != original")
        .select("place")
    )
    return _group_line_numbers_by_document(
        exact.union(_find_near_duplicate_lines(texts, distinct))
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    text: str = "text",
    key: str = "doc_id",
    output: str = "n_removed_lines",
) -> DataFrame:
    """Rewrite `text` without the lines that an earlier line makes redundant, and add their number as `output`.

    A line goes if an earlier one, kept or not, is equal to it, or if both have `min_chars` characters and differ
    by one inserted, deleted or replaced character. Lines end at a line feed and may be of any length. They are
    ordered by id, nulls last, then by a hash of the text, then by place. Blank lines stay, and so do null and empty
    texts. Every row gives one row; rows with the same id and text are one document and get the same result. Other
    columns pass through, but one named like `output` is replaced.
    """
    document = unused_column_name(docs, "document")
    numbers = unused_column_name(docs, "numbers")
    repeats = find_repeated_lines(docs, min_chars, text, key).toDF(document, numbers)
    marked = join_with_bitmap_filter(
        docs.withColumn(document, document_key(key, text)), repeats, document, "left"
    )
    kept = _select_lines(
        quoted_col(text),
        lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers),
    )
    changes = {
        text: F.when(F.col(numbers).isNull(), quoted_col(text)).otherwise(
            F.array_join(kept, "\n")
        ),
        output: fill_null(F.array_size(numbers), 0).cast("bigint"),
    }
    return marked.withColumns(changes).drop(document, numbers)
