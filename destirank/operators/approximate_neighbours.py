"""Approximate nearest neighbour search over standardised features.

Each query runs a beam search down a `CellIndex`, keeping its nearest cells at each level up to a candidate budget,
and is then compared only with the members of the selected leaves. The budgets are calibrated on a small sample of
probe queries, whose exact neighbours are computed in one extra pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from destirank.operators.cell_index import CellIndex, group_indices_by_cell
from destirank.operators.neighbours import (
    HITS,
    NEIGHBOURS,
    closest,
    neighbour_rows,
    search_cells,
    search_tile,
    tile_capacity,
    tile_queries,
    with_radius,
    without_spare_copies,
)
from destirank.operators.sparse_points import SparsePoints
from destirank.operators.tiles import Side
from destirank.runtime.bounded import broadcast_if_small, create_small_table
from destirank.runtime.scratch import materialize


def _exact_neighbour_paths(probes: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Return (id, path) rows with the index path of each probe's exact nearest neighbours."""
    probe_table, codec = probes.toArrow(), index.form

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_tile(
                probe_table, pa.Table.from_batches([batch]), codec, k
            ).to_batches()

    hits = index.members.select("fold", "id", "label", "point").mapInArrow(
        search_partition, HITS
    )
    ground_truth = materialize(
        neighbour_rows(closest(hits, k)).select("id", "neighbour_id")
    )
    paths = index.members.select(F.col("id").alias("neighbour_id"), "path")
    return materialize(
        paths.join(broadcast_if_small(ground_truth), "neighbour_id").select(
            "id", "path"
        )
    )


def _estimate_search_budgets(
    probes: DataFrame, index: CellIndex, k: int, recall: float
) -> list[float]:
    """Estimate each level's candidate budget to reach `recall`, spreading the allowed recall loss across levels."""
    true_paths = _exact_neighbour_paths(probes, index, k)
    selected_cells = index.at_root(probes)
    budgets = []
    for level in range(len(index.levels)):
        selected_cells = index.descend(probes, selected_cells, level)
        true_cells = true_paths.select(
            "id", F.get("path", F.least(F.lit(level), F.size("path") - 1)).alias("cell")
        )
        preceding_counts = true_cells.join(
            selected_cells, ["id", "cell"], "left"
        ).select(F.coalesce("seen", F.lit(math.inf)))
        level_recall = recall ** ((level + 1) / len(index.levels))
        budgets.append(
            max(
                k,
                float(
                    np.quantile(
                        preceding_counts.toArrow()[0], level_recall, method="higher"
                    )
                )
                + 1,
            )
        )
        selected_cells = selected_cells.filter(F.col("seen") < budgets[-1])
    return budgets


def _search_leaves(
    queries: DataFrame,
    selected_cells: DataFrame,
    index: CellIndex,
    k: int,
    queries_per_tile: int,
    members_per_tile: int,
) -> DataFrame:
    """Search the members of the selected leaves and return rows with the `HITS` schema.

    Each query searches the district of its nearest leaf first. That result bounds the search radius in the others.
    """
    is_primary = F.col("district") == F.first("district").over(
        Window.partitionBy("id").orderBy("seen")
    )
    by_district = selected_cells.withColumn("is_home", is_primary).groupBy(
        "id", "district", "is_home"
    )
    visits = materialize(by_district.agg(F.collect_list("cell").alias("cells")))
    members = index.members_by_district().select(
        "district", "cell", "fold", "id", "label", "point"
    )

    def search_districts(query_df: DataFrame, visit_df: DataFrame) -> DataFrame:
        sides = Side(visit_df.join(query_df, "id"), "id", queries_per_tile), Side(
            members, "id", members_per_tile
        )
        return search_cells(*sides, "district", index.form, k, group_indices_by_cell)

    primary_hits = closest(search_districts(queries, visits.filter("is_home")), k)
    remaining_visits = visits.filter("NOT is_home")
    if remaining_visits.isEmpty():
        return primary_hits
    primary_hits = materialize(primary_hits)
    return closest(
        search_districts(
            with_radius(queries.drop("radius"), primary_hits, k), remaining_visits
        ).unionByName(primary_hits),
        k,
    )


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = 0.9,
    cell_rows: int = 256,
    num_probes: int = 256,
) -> DataFrame:
    """Return (id, rank, neighbour_id, neighbour_label, distance): a full list per query, with exact distances.

    Queries are (id, features) and candidates are (id, label, features). `recall` is the target fraction of returned
    neighbours that are among the true `k` nearest. It is calibrated on `num_probes` queries; a larger sample matches
    the target more closely. Cells with at most `max(cell_rows, k)` candidates are not split.
    """
    spark = queries.sparkSession
    if queries.isEmpty() or candidates.isEmpty():
        return neighbour_rows(create_small_table(spark, [], HITS))

    codec = SparsePoints.fit(candidates)
    queries = materialize(
        queries.select(
            F.lit(0).alias("fold"),
            "id",
            F.lit(math.inf).alias("radius"),
            codec.packed(),
        )
    )
    candidates = candidates.select(
        F.lit(1).alias("fold"), "id", "label", codec.packed()
    )
    candidates = materialize(without_spare_copies(candidates, k))
    num_candidates, capacity = tile_capacity(candidates)
    # District sizes are skewed, so target only two thirds of a tile's capacity.
    num_districts = math.ceil(1.5 * num_candidates / capacity)
    index = CellIndex.build(candidates, codec, max(cell_rows, k), num_districts)
    budgets = _estimate_search_budgets(
        materialize(queries.orderBy(F.xxhash64("id")).limit(num_probes)),
        index,
        k,
        recall,
    )

    selected_cells = index.at_root(queries)
    for level, budget in enumerate(budgets):
        selected_cells = index.descend(queries, selected_cells, level, budget)
    queries_per_core = (
        queries.count() * num_districts / spark.sparkContext.defaultParallelism
    )
    return neighbour_rows(
        _search_leaves(
            queries,
            selected_cells,
            index,
            k,
            tile_queries(queries_per_core, capacity, k),
            capacity,
        )
    )
