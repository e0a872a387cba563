import numpy as np
import pytest

from destirank.operators.approximate_neighbours import approximate_neighbours
from destirank.queries.approximate import approx_nearest_users
from destirank.queries.features import FEATURE_MATRIX_SQL
from tests.support import make_points_table, run_sql


def brute_force_neighbours(
    points: np.ndarray, folds: np.ndarray, k: int
) -> list[tuple]:
    expected = []
    for query_idx, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        candidates = sorted(
            np.flatnonzero(folds != folds[query_idx]),
            key=lambda i: round(distances[i], 8),
        )
        for rank, neighbour_idx in enumerate(candidates[:k], 1):
            expected.append(
                (
                    f"{query_idx:06d}",
                    rank,
                    f"{neighbour_idx:06d}",
                    float(distances[neighbour_idx]),
                )
            )
    return expected


def test_recall_meets_threshold_with_split_cells_and_duplicate_points(spark):
    rng = np.random.default_rng(0)
    one_hot = np.hstack(
        [np.eye(size)[rng.integers(size, size=3_400)] for size in (4, 7, 12)]
    )
    points = np.hstack(
        [
            (one_hot - one_hot.mean(axis=0)) / one_hot.std(axis=0),
            rng.normal(size=(3_400, 2)),
        ]
    )
    queries, candidates = points[:400], points[400:]
    candidates[::3] = candidates[0]
    neighbours_df = approximate_neighbours(
        make_points_table(spark, queries),
        make_points_table(spark, candidates),
        10,
        cell_rows=20,
    )
    radii = [
        np.sort(np.linalg.norm(candidates - query, axis=1))[9] for query in queries
    ]
    is_true_neighbour = [
        row.distance <= radii[int(row.id)] * (1 + 1e-9)
        for row in neighbours_df.collect()
    ]
    assert len(is_true_neighbour) == 4_000
    assert 0.85 <= np.mean(is_true_neighbour) < 1


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_approx_nearest_users_meets_recall_threshold(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, matrix = run_sql(FEATURE_MATRIX_SQL, folder)
    train, test = (
        {row[1]: np.array(row[4]) for row in matrix if row[0] == cohort}
        for cohort in ("train", "test")
    )
    countries = dict(
        run_sql("SELECT id, country_destination FROM train_users", folder)[1]
    )
    neighbours_by_user = {user_id: [] for user_id in test}
    for row in sorted(approx_nearest_users(spark, folder).collect()):
        neighbours_by_user[row.id].append(row)

    candidates = np.array(list(train.values()))
    hits = 0
    for user_id, rows in neighbours_by_user.items():
        distances = dict(
            zip(train, np.linalg.norm(candidates - test[user_id], axis=1), strict=True)
        )
        assert [row.rank for row in rows] == list(range(1, 59))
        assert len({row.neighbour_id for row in rows}) == 58
        assert rows == sorted(rows, key=lambda row: (row.distance, row.neighbour_id))
        assert all(row.country == countries[row.neighbour_id] for row in rows)
        np.testing.assert_allclose(
            [row.distance for row in rows],
            [distances[row.neighbour_id] for row in rows],
        )
        radius = sorted(distances.values())[57] * (1 + 1e-9)
        hits += sum(row.distance <= radius for row in rows)
    assert hits / (58 * len(test)) >= 0.85
