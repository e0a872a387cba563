"""Distributed running totals and row numbers for windows too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import fill_null
from destirank.runtime.scratch import materialize


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<column>`, which includes the current row, and `total_<column>` for each of `sum_cols`.

    A plain window would sort each window partition in a single task. Instead, the data is range-partitioned
    evenly. Each range is summed independently, and only the per-range subtotals are accumulated in one task.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn(
            "_range", F.struct(F.spark_partition_id().alias("_no"), *partition_by)
        )
    )

    group_window = Window.partitionBy(*[F.col("_range")[name] for name in partition_by])
    preceding_window = group_window.orderBy("_range._no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned_df.groupBy("_range").agg(
        *[
            fill_null(F.sum(F.sum(name)).over(preceding_window), 0).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ],
        *[
            F.sum(F.sum(name)).over(group_window).alias(f"total_{name}")
            for name in sum_cols
        ],
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def with_row_index(
    df: DataFrame,
    output: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index in the given sort order."""
    numbered_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), ["_one"], order_by, partition_by
    )
    return numbered_df.select(*df.columns, (F.col("running__one") - 1).alias(output))
