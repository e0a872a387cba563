import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from destirank.operators import distributions, encoding, events, pivot
from destirank.operators.ordering import with_running_totals
from destirank.queries import building_blocks
from destirank.runtime.bounded import create_small_table
from destirank.schema import FAMILIES
from destirank.sources.tables import Inputs
from tests.awkward_tables import EVENT_VALUES, TEXTS
from tests.support import assert_same_rows, get_executed_plan, run_sql


@pytest.fixture
def many_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


def make_numbers_table(spark, values):
    return create_small_table(spark, [(float(value),) for value in values], "x double")


def test_running_totals_match_window_function(spark, many_ranges):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), i, rng.randrange(-3, 9))
        for i in range(900)
    ]
    df = create_small_table(spark, rows, "key string, place int, n bigint")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("n").over(window.orderBy(F.desc("place"))), F.sum("n").over(window)
    )
    assert_same_rows(
        with_running_totals(df, ["n"], [F.desc("place")], ["key"]), expected_df
    )


def test_pivot_column_names_are_unique_and_sanitized():
    values = {
        value
        for value in [
            *EVENT_VALUES,
            *TEXTS,
            "type_click",
            "click",
            "a_b",
            "a__b",
            "x" * 301,
        ]
        if value
    }
    names = [
        pivot.column_name(family, value) for family in FAMILIES for value in values
    ]
    assert len({name.lower() for name in names}) == len(names)
    assert all(re.fullmatch(r"[A-Za-z0-9_]{1,100}", name) for name in names)
    assert pivot.column_name("action", "search") == "action__search"


@pytest.mark.parametrize(
    ("query", "family", "least"),
    [
        (building_blocks.pivot_counts, "device_type", 0),
        (building_blocks.pivot_frequent, "action", 9),
    ],
)
def test_pivots_match_event_counts(spark, awkward_folder, query, family, least):
    _, pairs = run_sql(
        f"SELECT coalesce(user_id, 'NULL'), coalesce({family}, 'NULL') FROM sessions",
        awkward_folder,
    )
    counts = Counter(pairs)
    values = sorted(
        value for value, n in Counter(value for _, value in pairs).items() if n > least
    )
    user_ids = {user_id for user_id, value in pairs if value in values}
    wide_df = query(spark, awkward_folder)
    assert wide_df.columns == [
        "id",
        *(pivot.column_name(family, value) for value in values),
    ]
    assert_same_rows(
        wide_df,
        [
            (user_id, *(counts[user_id, value] for value in values))
            for user_id in user_ids
        ],
    )


def test_frequent_values_must_exceed_lower_threshold(spark):
    rows = [("action", "at", 7), ("action", "above", 8), ("action", "rest", 685)]
    totals_df = create_small_table(
        spark, rows, "family string, value string, num bigint"
    )
    assert {
        row.value for row in events.filter_frequent_totals(totals_df).collect()
    } == {"above", "rest"}
    assert (
        events.filter_frequent_totals(
            totals_df, events.FrequencyThreshold(events=6)
        ).count()
        == 3
    )


def test_event_counts_use_one_scan_and_one_shuffle(spark, small_folder):
    plan = get_executed_plan(
        events.compute_event_counts(Inputs(spark, small_folder)["sessions"])
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        "partial_count" in plan,
    ) == (1, 1, True)


def test_quantile_interpolation_matches_numpy(spark, many_ranges):
    values = np.random.default_rng(0).integers(-40, 200, 333) / 4
    frequencies_df = create_small_table(
        spark, Counter(values.tolist()).items(), "value double, n bigint"
    )
    levels = [0, 0.1, 0.25, 0.75, 1]
    assert distributions.exact_quantiles(frequencies_df, levels) == pytest.approx(
        np.quantile(values, levels)
    )


def test_event_duration_histogram_matches_numpy(spark, small_folder):
    seconds = np.ravel(
        run_sql(
            "SELECT secs_elapsed FROM sessions WHERE NOT isnan(secs_elapsed)",
            small_folder,
        )[1]
    )
    bins = sorted(building_blocks.histogram(spark, small_folder).collect())
    assert [row.n for row in bins] == np.histogram(seconds, 50)[0].tolist()
    assert sum(row.density * (row.high - row.low) for row in bins) == pytest.approx(1)


def test_distributions_handle_degenerate_columns(spark):
    assert_same_rows(
        distributions.compute_histogram(make_numbers_table(spark, [7] * 4), "x"),
        [(0, 6.5, 7.5, 4, 1.0)],
    )
    histogram_df = distributions.compute_histogram(
        make_numbers_table(spark, [0] * 9 + [30]), "x"
    )
    assert [row.n for row in sorted(histogram_df.collect())] == [9, 0, 1]
    assert distributions.estimate_kernel_density(
        make_numbers_table(spark, [7] * 4), "x"
    ).isEmpty()


def test_activity_kernel_density_matches_numpy(spark, small_folder):
    values = np.ravel(
        run_sql("SELECT log10(count(*)) FROM sessions GROUP BY user_id", small_folder)[
            1
        ]
    )
    _, x, density, bandwidth = np.transpose(
        sorted(building_blocks.kernel_density(spark, small_folder).collect())
    )
    assert bandwidth == pytest.approx(values.std(ddof=1) * len(values) ** -0.2)
    kernels = np.exp(-(((x - values[:, None]) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert density == pytest.approx(kernels.mean(axis=0))


def test_standardize_centres_constant_column_without_scaling(spark):
    assert_same_rows(
        encoding.standardize(
            make_numbers_table(spark, [0, 4]),
            ["x"],
            make_numbers_table(spark, [0, 0, 0]),
        ),
        [(0.0,), (4.0,)],
    )
