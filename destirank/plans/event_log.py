"""Batch jobs over the full event log. Each aggregates the log once and derives its tables from those counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import fill_null
from destirank.operators.aggregates import rollup_pair_counts
from destirank.operators.columns import union_all
from destirank.operators.events import (
    LONG_TAILED_FAMILIES,
    compute_event_counts,
    fill_event_nulls,
    filter_frequent_totals,
    compute_value_totals,
)
from destirank.operators.joins import join_lookup
from destirank.operators.pivot import (
    COLUMNS_PER_TABLE,
    WideLayout,
    build_count_maps,
    explode_count_maps,
    filter_count_maps,
)
from destirank.operators.profiling import null_ratio
from destirank.operators.users import union_cohorts
from destirank.runtime.bounded import create_small_table
from destirank.runtime.scratch import checkpoint, materialize
from destirank.runtime.session import map_concurrently, run_concurrently
from destirank.schema import EVENT_COUNT, FAMILIES, SECONDS, TOTAL
from destirank.sources.tables import Inputs, write_table, write_tables


def _write_wide_tables(
    output: str, tables: dict[str, tuple[DataFrame, DataFrame]], columns_per_table: int
) -> dict[str, list[DataFrame]]:
    """Write each (count maps, vocabulary) pair as a wide table, and their combined column metadata as `columns`.

    Columns beyond `columns_per_table` are split into `<name>_2`, `<name>_3` and so on, each with the same rows.
    """
    spark = next(iter(tables.values()))[0].sparkSession

    def write_column_groups(name: str) -> list[tuple[DataFrame, DataFrame]]:
        count_maps, vocabulary = tables[name]

        def write_column_group(
            group: tuple[int, WideLayout],
        ) -> tuple[DataFrame, DataFrame]:
            group_number, layout = group
            table_name = name if group_number == 1 else f"{name}_{group_number}"
            return write_table(
                layout.spread(count_maps), f"{output}/{table_name}"
            ), layout.legend(spark, table_name)

        return map_concurrently(
            spark,
            write_column_group,
            enumerate(WideLayout.in_groups(vocabulary, columns_per_table), 1),
        )

    written_groups = dict(
        zip(tables, map_concurrently(spark, write_column_groups, tables), strict=True)
    )
    write_table(
        union_all(
            *[metadata for groups in written_groups.values() for _, metadata in groups]
        ),
        f"{output}/columns",
    )
    return {name: [df for df, _ in groups] for name, groups in written_groups.items()}


def _build_vocabulary_with_totals(counts: DataFrame, *total_names: str) -> DataFrame:
    """Return the vocabulary of `counts`, including `total_names` even if the log is empty."""
    required_totals = create_small_table(
        counts.sparkSession,
        [(TOTAL, name) for name in total_names],
        "family string, value string",
    )
    return counts.select("family", "value").union(required_totals)


def build_session_features(
    inputs: Inputs, output: str, columns_per_table: int = COLUMNS_PER_TABLE
) -> DataFrame:
    """Write `wide` (one zero-filled row per user) and `columns` (its metadata). Return the counts in long format."""
    users = union_cohorts(inputs["train_users"], inputs["test_users"]).select(
        "cohort", "id"
    )
    # The full outer join retains ids with no matching user, because their values also need pivot columns.
    joined = checkpoint(
        users.join(
            build_count_maps(compute_event_counts(inputs["sessions"], fill_ids=False)),
            "id",
            "full",
        )
    )
    zero_counts = F.expr(f"map('{TOTAL}:{SECONDS}', 0L, '{TOTAL}:{EVENT_COUNT}', 0L)")
    count_maps = joined.filter("cohort IS NOT NULL").select(
        "cohort", "id", F.coalesce("counts", zero_counts).alias("counts")
    )
    _write_wide_tables(
        output,
        {
            "wide": (
                count_maps,
                _build_vocabulary_with_totals(
                    explode_count_maps(joined), SECONDS, EVENT_COUNT
                ),
            )
        },
        columns_per_table,
    )
    return explode_count_maps(count_maps)


def _to_count_arrays(wide_tables: list[DataFrame]) -> DataFrame:
    """Combine one family's wide tables into (id, counts), where `counts` is an array in column order."""
    parts = [
        df.selectExpr(
            "id",
            f"{part_index} AS part",
            f"CAST(array({', '.join(df.columns[1:])}) AS array<long>) AS counts",
        )
        for part_index, df in enumerate(wide_tables)
    ]
    ordered_counts = F.sort_array(F.collect_list(F.struct("part", "counts")))["counts"]
    return (
        union_all(*parts).groupBy("id").agg(F.flatten(ordered_counts).alias("counts"))
    )


def pivot_event_families(
    inputs: Inputs, output: str, columns_per_table: int = COLUMNS_PER_TABLE
) -> DataFrame:
    """Write one wide table per family and `columns` (their metadata). Return each written row as a count array."""
    count_maps = materialize(
        build_count_maps(
            compute_event_counts(inputs["sessions"]).filter(
                F.col("family").isin(*FAMILIES)
            )
        )
    )
    tables = {
        family: (
            count_maps,
            explode_count_maps(count_maps).filter(F.col("family") == family),
        )
        for family in FAMILIES
    }
    written_tables = _write_wide_tables(output, tables, columns_per_table)
    count_arrays = union_all(
        *[
            _to_count_arrays(written_tables[family]).select(
                F.lit(family).alias("family"), "*"
            )
            for family in FAMILIES
        ]
    )
    return count_arrays.withColumn(
        "total", F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    )


def _reconcile_totals(counts: DataFrame, direct_totals: DataFrame) -> None:
    """Raise an error if the per-id counts do not sum to the totals computed directly from the log."""
    per_id = counts.filter(
        F.col("family").isin(*LONG_TAILED_FAMILIES)
    ).withColumnRenamed("amount", "num")
    rolled_up = rollup_pair_counts(per_id, "family", "value").select(
        "family", "value", F.col("num").alias("rolled_up")
    )
    comparison = rolled_up.join(direct_totals, ["family", "value"], "full")
    if mismatch := comparison.filter(
        ~F.col("rolled_up").eqNullSafe(F.col("num"))
    ).first():
        raise RuntimeError(
            f"The per-id counts do not add up; did the log change while it was read? {mismatch}"
        )


def analyze_event_log(
    inputs: Inputs, output: str, columns_per_table: int = COLUMNS_PER_TABLE
) -> DataFrame:
    """Profile and aggregate the event log independently of the user tables.

    Writes `gaps` (data types and null ratios before and after filling nulls), `counts`, `totals` per action
    and action detail, `frequent`, the wide tables `frequent_action`, `frequent_action_detail` and `wide`, and
    their metadata table `columns`. Returns the counts with frequent values flagged. The only per-id total
    included is elapsed seconds.
    """
    spark, sessions = inputs.spark, inputs["sessions"]
    stages = {
        "raw": sessions.withColumnRenamed("user_id", "id"),
        "filled": fill_event_nulls(sessions),
    }
    null_ratios = union_all(
        *[
            null_ratio(df).withColumn("stage", F.lit(stage))
            for stage, df in stages.items()
        ]
    )
    counts = compute_event_counts(sessions).filter(
        (F.col("family") != TOTAL) | (F.col("value") == SECONDS)
    )
    written_tables = write_tables(
        output,
        gaps=null_ratios,
        counts=counts,
        totals=compute_value_totals(sessions, LONG_TAILED_FAMILIES),
    )
    counts, totals = written_tables["counts"], written_tables["totals"]
    frequent_values = write_table(filter_frequent_totals(totals), f"{output}/frequent")
    flagged_counts = join_lookup(
        counts,
        frequent_values.select("family", "value", F.lit(True).alias("frequent")),
        ["family", "value"],
    )

    count_maps = materialize(build_count_maps(counts))
    tables = {"wide": (count_maps, _build_vocabulary_with_totals(counts, SECONDS))}
    for family in LONG_TAILED_FAMILIES:
        family_vocabulary = frequent_values.filter(F.col("family") == family)
        tables[f"frequent_{family}"] = (
            filter_count_maps(count_maps, family_vocabulary),
            family_vocabulary,
        )
    run_concurrently(
        spark,
        lambda: _write_wide_tables(output, tables, columns_per_table),
        lambda: _reconcile_totals(counts, totals),
    )
    return flagged_counts.select(
        *counts.columns, fill_null("frequent", False).alias("frequent")
    )
