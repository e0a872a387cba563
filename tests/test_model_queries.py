"""Test the output shape and holdout quality of model queries that have no exact expected result."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from destirank.queries import models, reports
from destirank.queries.deliveries import CURRENT_USERS_SQL
from destirank.queries.sql_fragments import IN_HOLDOUT, IN_SAMPLE
from destirank.runtime.session import map_concurrently
from tests.support import run_sql


def run_queries(spark, folder: str, queries: list) -> dict:
    """Collect the query results concurrently, since the queries mostly wait on short stages."""
    results = map_concurrently(
        spark, lambda query: query(spark, folder).collect(), queries
    )
    return dict(zip(queries, results, strict=True))


@pytest.fixture(scope="module")
def small(spark, small_folder) -> dict:
    selection_queries = [
        models.compare_models,
        models.tune_forest,
        models.tune_boosting,
    ]
    return run_queries(
        spark,
        small_folder,
        [*selection_queries, models.score_with_saved_model, reports.forecast_to_report],
    )


@pytest.fixture(scope="module")
def baseline(medium_folder) -> float:
    return run_sql(
        f"SELECT ndcg FROM ({models.BASELINE_SQL}) WHERE baseline = 'overall'",
        medium_folder,
    )[1][0][0]


def check_and_get_holdout_ndcg(rows: list, folder: str) -> float:
    """Return mean holdout NDCG, asserting exactly the holdout and test users have five distinct destinations each."""
    labels = dict(
        run_sql(
            f"SELECT id, country_destination FROM train_users WHERE {IN_HOLDOUT}",
            folder,
        )[1]
    )
    rankings = defaultdict(dict)
    for row in rows:
        rankings[row.cohort, row.id][row.country] = row.rank
    _, test_users = run_sql("SELECT 'test', id FROM test_users", folder)
    assert rankings.keys() == {
        *(("holdout", user_id) for user_id in labels),
        *test_users,
    }
    assert len(rows) == 5 * len(rankings)
    assert all(sorted(ranks.values()) == [1, 2, 3, 4, 5] for ranks in rankings.values())
    return fmean(
        1 / math.log2(rankings["holdout", user_id].get(country, math.inf) + 1)
        for user_id, country in labels.items()
    )


def check_and_get_mean_accuracies(
    rows: list, folder: str, *keys: str
) -> dict[tuple, float]:
    """Return each candidate's mean accuracy, asserting that it covers the sample in ten evenly sized folds."""
    (sample_size,) = run_sql(
        f"SELECT count(*) FROM train_users WHERE {IN_SAMPLE}", folder
    )[1][0]
    candidates = defaultdict(list)
    for row in rows:
        candidates[tuple(row[key] for key in keys)].append(row)
    for folds in candidates.values():
        assert sorted((row.fold, row.n_users) for row in folds) == [
            (i, len(range(i, sample_size, 10))) for i in range(10)
        ]
        assert [row.mean_accuracy for row in folds] == pytest.approx(
            [fmean(row.accuracy for row in folds)] * 10
        )
    return {key: round(folds[0].mean_accuracy, 9) for key, folds in candidates.items()}


def test_compare_models_ranks_by_mean_accuracy(small, small_folder):
    means = check_and_get_mean_accuracies(
        small[models.compare_models], small_folder, "model"
    )
    model_names = ["logistic", "naive_bayes", "forest", "knn", "boosting", "neural_net"]
    expected = sorted(model_names, key=lambda model: -means[(model,)])
    assert sorted(
        {(row.place, row.model) for row in small[models.compare_models]}
    ) == list(enumerate(expected, 1))


@pytest.mark.parametrize(
    ("query", "size", "count"),
    [(models.tune_forest, "trees", 165), (models.tune_boosting, "rounds", 18)],
)
def test_tuning_selects_smallest_model_with_best_accuracy(
    small, small_folder, query, size, count
):
    means = check_and_get_mean_accuracies(small[query], small_folder, "depth", size)
    assert len(means) == count
    best_params = min(means, key=lambda params: (-means[params], params))
    assert {(row.depth, row[size]) for row in small[query] if row.is_best} == {
        best_params
    }


def test_saved_model_scores_exactly_the_inserted_users(small, small_folder):
    _, new_ids = run_sql(
        f"SELECT id FROM ({CURRENT_USERS_SQL}) WHERE outcome = 'inserted'", small_folder
    )
    expected = [(user_id, rank) for (user_id,) in new_ids for rank in range(1, 6)]
    assert sorted(
        (row.id, row.rank) for row in small[models.score_with_saved_model]
    ) == sorted(expected)


def test_forecast_report_counts_each_user_once(small, small_folder):
    user_counts = run_sql(
        "SELECT (SELECT count(*) FROM train_users), (SELECT count(*) FROM test_users)",
        small_folder,
    )[1][0]
    rows = small[reports.forecast_to_report]
    assert (
        sum(row.actual for row in rows),
        sum(row.predicted for row in rows),
    ) == user_counts


@pytest.fixture(scope="module")
def large(spark, large_folder) -> dict:
    return run_queries(
        spark, large_folder, [models.predict_destinations, models.fit_penalised_network]
    )


def test_models_outperform_frequency_baseline_on_large_dataset(large, large_folder):
    (baseline_ndcg,) = run_sql(
        f"SELECT ndcg FROM ({models.BASELINE_SQL}) WHERE baseline = 'overall'",
        large_folder,
    )[1][0]
    for model in "logistic", "forest", "neural_net", "boosting":
        rows = [row for row in large[models.predict_destinations] if row.model == model]
        assert check_and_get_holdout_ndcg(rows, large_folder) > baseline_ndcg + 0.1
