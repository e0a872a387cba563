"""Pivoting counts into wide tables with a data-dependent schema.

Counts are collected into one map per id, and columns are projected from the maps. This needs a single aggregation
regardless of table width, and a large vocabulary can be split across several tables without another shuffle.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.operators.aggregates import pair_counts, unpivot_values
from destirank.operators.events import (
    DEFAULT_FREQUENCY_THRESHOLD,
    FrequencyThreshold,
    fill_event_nulls,
    find_frequent_values,
    compute_value_totals,
)
from destirank.runtime.bounded import (
    collect_model_rows,
    create_lookup_table,
    create_small_table,
)
from destirank.schema import EVENT_COUNT, FAMILIES, NULL_TOKEN, SECONDS, TOTAL

COLUMNS_PER_TABLE = 1_000
_COLUMN_MAPPING_SCHEMA = (
    "table_name string, position int, column_name string, family string, value string"
)
_MAX_NAME_LENGTH = 48
_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")


def column_name(family: str, value: str) -> str:
    """Build a safe column name from the family and value alone, so it stays stable as the vocabulary grows.

    Column names are case-insensitive and break on dots or backticks. Values that need sanitizing are suffixed
    with a hash of the original string, so `Phone` and `phone` do not collide.
    """
    if family == TOTAL:
        return value
    is_safe = (
        len(value) <= _MAX_NAME_LENGTH
        and _SAFE_NAME_PATTERN.fullmatch(value)
        and value != NULL_TOKEN.lower()
    )
    if is_safe or value == NULL_TOKEN:
        return f"{family}__{value}"
    sanitized = "_".join(re.findall(r"[a-z0-9]+", value.lower()))[:_MAX_NAME_LENGTH]
    return f"{family}__{sanitized}__{hashlib.sha256(value.encode()).hexdigest()[:12]}"


def event_sort_key(family: str, value: str) -> tuple:
    """Return a sort key: seconds, event count, then families in event log order with values in code point order."""
    if family == TOTAL:
        return 0, (SECONDS, EVENT_COUNT).index(value)
    return 1 + FAMILIES.index(family), value


class WideColumn(NamedTuple):
    name: str
    family: str
    value: str


@dataclass(frozen=True)
class WideLayout:
    """The ordered count columns of a wide table."""

    columns: tuple[WideColumn, ...]

    @classmethod
    def of(cls, counts: DataFrame) -> Self:
        """Build a layout with one column per distinct (family, value) in `counts`."""
        pairs = collect_model_rows(
            counts.select("family", "value").distinct(), "distinct event values"
        )
        return cls._of_pairs(sorted(pairs, key=lambda pair: event_sort_key(*pair)))

    @classmethod
    def _of_pairs(cls, pairs: Iterable[tuple[str, str]]) -> Self:
        return cls(
            tuple(
                WideColumn(column_name(family, value), family, value)
                for family, value in pairs
            )
        )

    @classmethod
    def in_groups(
        cls, vocabulary: DataFrame, max_columns: int = COLUMNS_PER_TABLE
    ) -> Iterator[Self]:
        """Split a (family, value) vocabulary of any size into one or more consecutive layouts of up to `max_columns`."""
        column_group = F.when(F.col("family") == TOTAL, F.col("value")).otherwise(
            F.col("family")
        )
        group_order = F.array_position(
            array_literal([SECONDS, EVENT_COUNT, *FAMILIES], "string"), column_group
        )
        batches = batched(
            vocabulary.select("family", "value")
            .distinct()
            .orderBy(group_order, "value")
            .toLocalIterator(),
            max_columns,
        )
        yield cls._of_pairs(next(batches, ()))
        yield from map(cls._of_pairs, batches)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def with_totals(self) -> Self:
        """Return the layout with both total columns first, even if the event log is empty."""
        totals = (WideColumn(name, TOTAL, name) for name in (SECONDS, EVENT_COUNT))
        return type(self)(
            (*totals, *(column for column in self.columns if column.family != TOTAL))
        )

    def legend(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a table mapping each column name to its family and original value."""
        entries = [
            (table_name, position, *column)
            for position, column in enumerate(self.columns)
        ]
        return create_small_table(spark, entries, _COLUMN_MAPPING_SCHEMA).coalesce(1)

    def spread(self, count_maps: DataFrame) -> DataFrame:
        """Expand the `counts` map from `build_count_maps` into this layout's zero-filled columns."""
        passthrough_cols = [name for name in count_maps.columns if name != "counts"]
        keys = array_literal(
            [f"{family}:{value}" for _, family, value in self.columns], "string"
        )
        zeros = F.map_from_arrays(
            keys, array_literal([0] * len(self.columns), "bigint")
        )
        # map_zip_with hashes the keys and preserves the first map's order; per-column lookups would each scan the map.
        dense_counts = F.map_values(
            F.map_zip_with(
                zeros, "counts", lambda _, zero, count: F.coalesce(count, zero)
            )
        )
        count_exprs = (
            f"get(counts, {index}) AS {name}" for index, name in enumerate(self.names)
        )
        return count_maps.select(
            *passthrough_cols, dense_counts.alias("counts")
        ).selectExpr(*passthrough_cols, *count_exprs)


def build_count_maps(counts: DataFrame) -> DataFrame:
    """Aggregate (id, family, value, amount) into (id, counts), where `counts` maps `family:value` to its amount."""
    entries = F.collect_list(F.struct(F.concat_ws(":", "family", "value"), "amount"))
    # Map-side collect_list would not reduce the shuffle size, so repartition before aggregating.
    return (
        counts.repartition("id")
        .groupBy("id")
        .agg(F.map_from_entries(entries).alias("counts"))
    )


def filter_count_maps(count_maps: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Filter count maps to a small (family, value) vocabulary without a shuffle, dropping rows whose map is empty."""
    vocabulary_keys = vocabulary.agg(
        F.collect_list(F.concat_ws(":", "family", "value"))
    ).scalar()
    # Exploding a single-element array prevents the filter from re-evaluating the intersection.
    keyed_df = count_maps.withColumn(
        "keys",
        F.explode(F.array(F.array_intersect(F.map_keys("counts"), vocabulary_keys))),
    )
    filtered_counts = F.map_from_arrays(
        "keys", F.transform("keys", lambda key: F.col("counts")[key])
    )
    return (
        keyed_df.filter(F.size("keys") > 0)
        .withColumn("counts", filtered_counts)
        .drop("keys")
    )


def explode_count_maps(count_maps: DataFrame) -> DataFrame:
    """Explode count maps into long format, reversing `build_count_maps`. Other columns are repeated on each row."""
    passthrough_cols = [name for name in count_maps.columns if name != "counts"]
    family = F.substring_index("key", ":", 1)
    value = F.substr("key", F.length(family) + 2)
    entries = count_maps.select(
        *passthrough_cols, F.explode("counts").alias("key", "amount")
    )
    return entries.select(
        *passthrough_cols, family.alias("family"), value.alias("value"), "amount"
    )


def pivot_counts(
    sessions: DataFrame, family: str, layout: WideLayout | None = None
) -> DataFrame:
    """Pivot events to one row per id, with a count column for each value of `family`, or of `layout` if given."""
    layout = layout or WideLayout.of(compute_value_totals(sessions, [family]))
    pivot_values = create_lookup_table(
        sessions.sparkSession,
        [(column.value,) for column in layout.columns],
        "value string",
    )
    event_values = unpivot_values(
        fill_event_nulls(sessions), [family], keep=["id"], name="family"
    ).join(pivot_values, "value", "left_semi")
    return layout.spread(
        build_count_maps(
            pair_counts(event_values, "id", "family", "value").withColumnRenamed(
                "num", "amount"
            )
        )
    )


def pivot_frequent(
    sessions: DataFrame,
    family: str,
    threshold: FrequencyThreshold = DEFAULT_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Apply `pivot_counts` to frequent values only. Ids with no frequent values are omitted."""
    return pivot_counts(
        sessions,
        family,
        WideLayout.of(find_frequent_values(sessions, [family], threshold)),
    )
