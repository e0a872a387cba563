"""Read and validate CSV deliveries as numbered lines: (file_name, line_no, exported_at, line_text).

A file may be redelivered in full or in part, so lines are keyed by file name and line number.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from destirank.functions.columns import array_literal
from destirank.functions.csv_fields import (
    nullify_missing_tokens,
    parse_field,
    split_fields,
)
from destirank.runtime.scratch import materialize
from destirank.schema import DESTINATION, SESSIONS, TRAIN_USERS

LINE_KEY = ["file_name", "line_no"]
OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
INCOMPLETE = "incomplete"


@dataclass(frozen=True)
class FileLayout:
    """The schema of a delivered file, in column order, and its required (non-null) columns."""

    schema: StructType
    required: tuple[str, ...] = ()


USER_FILE_LAYOUT = FileLayout(
    TRAIN_USERS, ("id", "date_account_created", "timestamp_first_active", DESTINATION)
)
SESSION_FILE_LAYOUT = FileLayout(SESSIONS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder` as numbered lines, using each file's modification time as `exported_at`.

    Large files are read in parallel splits. Line numbers come from a running total of per-split line counts
    within each file. A file delivered to several subfolders is deduplicated to the earliest copy of each line.
    """
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("_metadata.file_name"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("exported_at"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum(F.count("*")).over(Window.partitionBy("path").orderBy("split"))
    offsets_df = lines.groupBy("path", "split").agg(
        (last_line_no - F.max("serial")).alias("shift")
    )
    numbered_df = lines.join(offsets_df, ["path", "split"]).select(
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        (F.col("serial") + F.col("shift")).alias("line_no"),
        F.struct("exported_at", "line_text").alias("delivery"),
    )
    return (
        numbered_df.groupBy(LINE_KEY)
        .agg(F.min("delivery").alias("delivery"))
        .select(*LINE_KEY, "delivery.*")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove duplicate lines. Duplicates match on every column, so a hash aggregate is sufficient."""
    return lines.distinct()


def find_header_mismatches(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return (file_name, position, expected, found) for each header field that does not match the layout."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        array_literal(layout.schema.names, "string").alias("expected"),
        F.coalesce(split_fields(F.col("line_text")), F.array("line_text")).alias(
            "found"
        ),
    )
    pairs = headers.select(
        "file_name",
        F.posexplode(F.arrays_zip("expected", "found")).alias("position", "pair"),
    )
    header_fields = pairs.select("file_name", "position", "pair.*")
    return header_fields.filter(
        ~F.col("expected").eqNullSafe(F.col("found"))
    ).distinct()


def split_text_fields(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Split data lines into one string column per field and add a `well_formed` flag."""
    # The explode blocks predicate pushdown. Otherwise, downstream filters would be rewritten against
    # the raw line and split it again for every field.
    fields = F.explode(
        F.array(nullify_missing_tokens(split_fields(F.col("line_text"))))
    )
    return (
        filter_data_lines(lines)
        .withColumn("fields", fields)
        .selectExpr(
            *lines.columns,
            f"array_size(fields) <=> {len(layout.schema)} AS well_formed",
            *[
                f"get(fields, {index}) AS `{name}`"
                for index, name in enumerate(layout.schema.names)
            ],
        )
    )


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse data lines and add a `status`. Valid lines get typed columns; invalid lines keep their raw text."""
    numeric_columns = {
        field.name: parse_field(F.col(field.name), field.dataType)
        for field in layout.schema
        if field.dataType != StringType()
    }
    status = (
        F.when(~F.col("well_formed"), MALFORMED)
        .when(
            _any(
                [
                    F.isnotnull(name) & F.isnull(parsed)
                    for name, parsed in numeric_columns.items()
                ]
            ),
            BAD_NUMBER,
        )
        .when(_any([F.isnull(name) for name in layout.required]), INCOMPLETE)
        .otherwise(OK)
    )
    validated_df = split_text_fields(lines, layout).withColumns(
        {"status": status, **numeric_columns}
    )
    field_exprs = [
        f"if(status = '{OK}', `{name}`, NULL) AS `{name}`"
        for name in layout.schema.names
    ]
    metadata = [name for name in lines.columns if name != "line_text"]
    return validated_df.selectExpr(
        *metadata,
        "status",
        f"if(status = '{OK}', NULL, line_text) AS line_text",
        *field_exprs,
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their source metadata."""
    return parsed_df.filter(F.col("status") == OK).drop("status", "line_text")


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed_df.filter(F.col("status") != OK).select(
        *LINE_KEY, "status", "line_text"
    )
