"""Test approximate queries against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from destirank.operators import roc, sketches
from destirank.operators.events import FrequencyThreshold
from destirank.queries import approximate
from destirank.queries.evaluation import ROC_AUC_SQL
from destirank.queries.sql_fragments import unpivot_sql
from destirank.runtime.bounded import create_small_table
from destirank.schema import FAMILIES
from tests.support import run_sql


@pytest.fixture(params=["medium_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequency_estimates_within_bounds(
    estimates: dict, counts: dict, threshold: float
) -> None:
    assert {key for key, n in counts.items() if n > threshold} <= estimates.keys()
    for key, estimate in estimates.items():
        assert estimate > threshold
        assert 0 <= estimate - counts[key] <= threshold / 10


def test_approx_frequent_values_within_error_bounds(spark, folder):
    values_sql = unpivot_sql("sessions", ["user_id", "action", "action_detail"])
    _, rows = run_sql(
        f"SELECT column_name, coalesce(value, 'NULL'), count(*) FROM {values_sql} GROUP BY ALL",
        folder,
    )
    counts = {row[:2]: row[2] for row in rows}
    estimates = {
        row[:2]: row[2]
        for row in approximate.approx_frequent_values(spark, folder).collect()
    }
    assert_frequency_estimates_within_bounds(
        estimates, counts, sum(counts.values()) / 300
    )


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    df = spark.range(300_000).select(
        F.when(row_id % 3 == 0, -1).when(row_id % 3 == 1, row_id % 31).otherwise(row_id)
    )
    estimates_df = sketches.approx_frequent_values(
        df.toDF("x"), ["x"], FrequencyThreshold(), max_tracked=500
    )
    counts = dict(df.toDF("x").groupBy(F.col("x").cast("string")).count().collect())
    assert_frequency_estimates_within_bounds(
        {row.value: row.estimate for row in estimates_df.collect()}, counts, 3_000
    )


def test_approx_users_per_value_within_error_bounds(spark, folder):
    values_sql = unpivot_sql("sessions", FAMILIES, "user_id,")
    sql = f"SELECT column_name, coalesce(value, 'NULL'), count(*), count(DISTINCT user_id) FROM {values_sql} GROUP BY ALL"
    exact = sorted(run_sql(sql, folder)[1])
    estimates = sorted(approximate.approx_users_per_value(spark, folder).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    user_counts = np.array([row[3] for row in exact])
    errors = np.abs([row.approx_users for row in estimates] - user_counts)
    assert (errors <= np.maximum(3, 0.15 * user_counts)).all()
    assert (errors > np.maximum(2, 0.05 * user_counts)).sum() <= 0.05 * len(user_counts)


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    statements = {
        "age": "SELECT age FROM train_users WHERE NOT isnan(age)",
        "secs_elapsed": "SELECT secs_elapsed FROM sessions WHERE NOT isnan(secs_elapsed)",
        "num_of_action": "SELECT count(*) FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id",
    }
    measures = {
        name: np.ravel(run_sql(sql, folder)[1]) for name, sql in statements.items()
    }
    rows = approximate.approx_numeric_quantiles(spark, folder).collect()
    assert len(rows) == 18
    for measure, pct, n, estimate in rows:
        values = measures[measure]
        tolerance = n / 1000 + 1
        assert n == len(values)
        assert estimate in values if n else estimate is None
        assert (
            not n
            or (values < estimate).sum() + 1 - tolerance
            <= n * pct / 100
            <= (values <= estimate).sum() + tolerance
        )


def test_approx_roc_auc_within_tolerance(spark, folder):
    exact = sorted(run_sql(ROC_AUC_SQL, folder)[1])
    estimates = sorted(approximate.approx_roc_auc(spark, folder).collect())
    assert [row[:4] for row in estimates] == [row[:4] for row in exact]
    assert [row.auc for row in estimates] == pytest.approx(
        [row[4] for row in exact], abs=0.002
    )


def test_approx_roc_auc_handles_rare_class_with_narrow_score_range(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(40_000) > 0.002).astype(int)
    scores = (rng.random(40_000) + 0.3 * (labels == 0)) * 1e-12
    df = create_small_table(
        spark,
        zip(labels, scores[:, None], strict=True),
        "label int, probability array<double>",
    )
    assert roc.approx_roc_auc(df, []).first().auc == pytest.approx(
        roc.roc_auc(df, []).first().auc, abs=0.002
    )
