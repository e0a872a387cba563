"""A space-partitioning tree of cells over standardised points, stored as one table per level.

After standardisation, a point's largest coordinate is its most distinctive feature, and nearby points tend to
share it. Top-level cells group points by that feature and by their norm. Oversized cells are split recursively in
the same way, by the axis along which each point deviates most from the cell's centroid.

A query searches many small cells, most of which hold low-norm points. Cells with a similar mean norm are therefore
range-partitioned into *districts*, and a query is shuffled once to each district it needs, with its cell list there.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.functions.ranking import top_label
from destirank.operators.columns import union_all
from destirank.operators.joins import join_lookup
from destirank.operators.neighbours import length
from destirank.operators.sparse_points import SparsePoints
from destirank.operators.tiles import Side, cogroup_in_tiles
from destirank.runtime.arrays import (
    chunks,
    flatten_lists,
    iter_group_indices,
    to_matrix,
)
from destirank.runtime.scratch import materialize

_ROOT = 0
_RINGS = 12
_FAN_OUT = 16
_TILE_VALUES = 2**22
_TILE_QUERIES = 2**15

# There are far fewer centroids than points, so during traversal one task handles the centroids of several districts.
_DISTRICTS_PER_REGION = 4

# Only points that are identical up to rounding error reach this depth. They remain in a single leaf.
_MAX_LEVELS = 64

_SELECTED_CELLS_SCHEMA = (
    "id string, cell bigint, size bigint, is_leaf boolean, district int, gap double"
)


def _max_deviation_axis(codec: SparsePoints) -> Column:
    """Return the axis and sign of each point's largest deviation from its `centre`, encoded as one integer."""

    @F.arrow_udf("bigint")
    def argmax_deviation(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for points, centroids in batches:
            for chunk in chunks(len(points), codec.block_rows):
                deviations = codec.dense(points[chunk]) - to_matrix(centroids[chunk])
                yield pa.array(np.hstack([deviations, -deviations]).argmax(axis=1))

    return argmax_deviation("point", "centre")


def _region() -> Column:
    return F.floor(F.col("district") / _DISTRICTS_PER_REGION).alias("region")


def _summarize_cells(
    members: DataFrame,
    codec: SparsePoints,
    leaf_size: float,
    boundaries: Sequence[float],
) -> DataFrame:
    """Return one row per cell with its size, centroid, mean squared norm, district and parent's region."""
    moments = (
        Summarizer.metrics("count", "mean", "normL2")
        .summary(array_to_vector("features"))
        .alias("of")
    )
    keys = "region", "parent", "cell"
    size = F.col("of.count")
    summary = members.select(*keys, codec.unpacked()).groupBy(*keys).agg(moments)
    stat_columns = {
        "size": size,
        "is_leaf": size <= leaf_size,
        "centre": vector_to_array("of.mean"),
        "mean_square": length(vector_to_array("of.normL2")) ** 2 / size,
    }
    district = F.size(
        F.filter(
            array_literal(boundaries, "double"),
            lambda boundary: boundary < F.col("mean_square"),
        )
    )
    return materialize(
        summary.withColumns(stat_columns).withColumn("district", district).drop("of")
    )


def group_indices_by_cell(
    visits: pa.Table, members: pa.Table, name: str = "cell"
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (visit row indices, member row indices) for each cell in both `visits["cells"]` and `members[name]`."""
    cell_lists = visits["cells"].combine_chunks()
    member_indices = dict(iter_group_indices(members[name].to_numpy()))
    visit_indices = np.arange(len(cell_lists)).repeat(cell_lists.value_lengths())
    return (
        (visit_indices[entries], member_indices[cell])
        for cell, entries in iter_group_indices(flatten_lists(cell_lists))
        if cell in member_indices
    )


def _nearest_cells(
    visits: pa.Table, cells: pa.Table, codec: SparsePoints, budget: float
) -> pa.Table:
    """Select the nearest children of each visit's cells until they cover `budget` points, as `_SELECTED_CELLS_SCHEMA`."""
    cells = cells.sort_by("cell")
    centroids = to_matrix(cells["centre"])
    mean_squares = cells["mean_square"].to_numpy()
    sizes = cells["size"].to_numpy()
    results = []
    for block in (
        visits[chunk]
        for chunk in chunks(
            len(visits), min(codec.block_rows, _TILE_VALUES // len(cells))
        )
    ):
        points = codec.dense(block["point"])
        distances = np.full((len(block), len(cells)), np.inf)
        for rows, children in group_indices_by_cell(block, cells, "parent"):
            distances[rows[:, None], children] = (
                mean_squares[children] - 2 * points[rows] @ centroids[children].T
            )
        nearest = []
        for query_distances in distances:
            candidates = np.flatnonzero(query_distances != np.inf)
            candidates = candidates[np.argsort(query_distances[candidates])]
            nearest.append(
                candidates[sizes[candidates].cumsum() - sizes[candidates] < budget]
            )
        row = np.arange(len(block)).repeat([len(indices) for indices in nearest])
        col = np.concatenate(nearest)
        selected = cells.select(["cell", "size", "is_leaf", "district"]).take(col)
        results.append(
            selected.add_column(0, "id", block["id"].take(row)).append_column(
                "gap", pa.array(distances[row, col])
            )
        )
    return pa.concat_tables(results)


@dataclass(frozen=True)
class CellIndex:
    """Tree index. `levels` holds the cells from the top down; `members` holds each point with its leaf `cell` and `path`."""

    form: SparsePoints
    levels: list[DataFrame]
    members: DataFrame

    @classmethod
    def build(
        cls,
        points: DataFrame,
        codec: SparsePoints,
        leaf_size: int,
        num_districts: int = 1,
    ) -> Self:
        """Index `points`, which need a `features` or packed `point` column. Cells larger than `leaf_size` are split."""
        points = points.select(
            "*", codec.unpacked() if "point" in points.columns else codec.packed()
        )
        norm_bucket = F.floor(F.log2(F.col("square") / codec.width)) + _RINGS // 2
        top_cell = F.xxhash64(
            top_label("features"),
            F.least(F.greatest(norm_bucket, F.lit(0)), F.lit(_RINGS - 1)),
        )
        initial_columns = {
            "region": F.lit(0).cast("bigint"),
            "parent": F.lit(_ROOT).cast("bigint"),
            "cell": top_cell,
        }
        assigned = (
            points.withColumn("square", length() ** 2)
            .withColumns(initial_columns)
            .drop("features")
        )
        active_points = materialize(assigned.withColumn("path", F.array("cell")))
        levels = []
        leaf_points = []
        probabilities = [i / num_districts for i in range(1, num_districts)]
        boundaries = (
            active_points.approxQuantile("square", probabilities, 1e-3)
            if probabilities
            else []
        )
        while True:
            levels.append(
                _summarize_cells(
                    active_points,
                    codec,
                    leaf_size if len(levels) + 1 < _MAX_LEVELS else math.inf,
                    boundaries,
                )
            )
            cells_to_split = (
                levels[-1]
                .filter("NOT is_leaf")
                .select("cell", "size", "centre", _region())
            )
            if cells_to_split.isEmpty():
                return cls(codec, levels, union_all(*leaf_points, active_points))
            leaf_points.append(
                join_lookup(
                    active_points, cells_to_split.select("cell"), ["cell"], "left_anti"
                )
            )
            fan_out = F.least(F.ceil(4 * F.col("size") / leaf_size), F.lit(_FAN_OUT))
            child_cell = F.xxhash64(
                "cell", F.pmod(F.xxhash64("cell", _max_deviation_axis(codec)), fan_out)
            )
            reassigned = join_lookup(
                active_points.drop("region"), cells_to_split, ["cell"], "inner"
            )
            reassigned = reassigned.withColumns(
                {"parent": F.col("cell"), "cell": child_cell}
            ).drop("size", "centre")
            active_points = materialize(
                reassigned.withColumn("path", F.array_append("path", F.col("cell")))
            )

    def members_by_district(self) -> DataFrame:
        """Return `members` joined with the `district` of their leaf cell."""
        leaves = union_all(
            *[
                level.filter("is_leaf").select("cell", "district")
                for level in self.levels
            ]
        )
        return join_lookup(self.members, leaves, ["cell"], "inner")

    @staticmethod
    def at_root(queries: DataFrame) -> DataFrame:
        """Return the initial cell selection, with every query assigned to the root."""
        root = {"cell": _ROOT, "size": 0, "is_leaf": False, "district": 0, "gap": 0.0}
        return queries.select(
            "id", *[F.lit(value).alias(name) for name, value in root.items()]
        )

    def descend(
        self,
        queries: DataFrame,
        selected_cells: DataFrame,
        level: int,
        budget: float = math.inf,
    ) -> DataFrame:
        """Expand the non-leaf `selected_cells` of the (id, point) `queries` into their children at `level`.

        Cells are ranked by their members' mean squared distance to the query. `seen` is the cumulative point count
        of the preceding cells, and a query keeps only the cells where `seen` is below `budget`.
        """
        codec = self.form
        tile_rows = math.ceil(_TILE_VALUES / self.form.width)

        def select_children(tile_visits: pa.Table, children: pa.Table) -> pa.Table:
            if not len(tile_visits) or not len(children):
                return pa.table({})
            return _nearest_cells(tile_visits, children, codec, budget)

        cells = F.collect_list(F.col("cell").cast("bigint")).alias("cells")
        visits = (
            selected_cells.filter("NOT is_leaf").groupBy("id", _region()).agg(cells)
        )
        children = cogroup_in_tiles(
            Side(
                visits.join(queries.select("id", "point"), "id"),
                "id",
                min(_TILE_QUERIES, 2 * tile_rows),
            ),
            Side(self.levels[level], "cell", tile_rows),
            ["region"],
        ).applyInArrow(select_children, _SELECTED_CELLS_SCHEMA)
        candidate_cells = children.union(
            selected_cells.filter("is_leaf").select(*children.columns)
        )
        preceding_count = F.sum("size").over(
            Window.partitionBy("id").orderBy("gap", "cell")
        ) - F.col("size")
        return materialize(
            candidate_cells.withColumn("seen", preceding_count).filter(
                F.col("seen") < budget
            )
        )
