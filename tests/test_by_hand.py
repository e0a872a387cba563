"""Test queries on a small synthetic dataset against hand-computed results."""

import math
import os
from datetime import datetime

import pytest

from destirank.plans import event_log
from destirank.plans.deliveries import load_files
from destirank.queries import events, features, models
from destirank.schema import TABLES
from destirank.sources.deliveries import SESSION_FILE_LAYOUT, read_lines
from destirank.sources.tables import Inputs
from tests.support import assert_same_rows, write_tables

THIRD_PLACE_NDCG = 1 / math.log2(4)
SECOND_PLACE_NDCG = 1 / math.log2(3)


def _make_user(user_id: str, **overrides: object) -> dict:
    return {
        "id": user_id,
        "date_account_created": "2020-01-02",
        "timestamp_first_active": 20200102000000,
        **overrides,
    }


ROWS = {
    "train_users": [
        _make_user("a", age=20.0, country_destination="US"),
        _make_user("b", age=40.0, country_destination="FR"),
    ],
    "test_users": [_make_user("NULL"), _make_user("c")],
    "sessions": [
        ("a", "show", "view", "-unknown-", "Mac", 1.75),
        ("a", "show", "view", "-unknown-", "Mac", 1.75),
        ("c", "book", None, "pay", "mac", math.nan),
        (None, "show", "view", None, "Mac", -2.5),
    ],
    "class_scores": [
        ("a", "m", 0, 0, [0.8, 0.2, 0.0]),
        ("b", "m", 1, 1, [0.8, 0.2, 0.0]),
        ("a", "n", 0, 0, [0.2, 0.5, 0.3]),
        ("b", "n", 1, 1, [0.2, 0.8, -0.1]),
        ("c", "n", None, None, [0.25, 0.25, 0.5]),
    ],
    "class_names": [(0, "US"), (1, "FR")],
}

COUNTS = {
    "a": [
        ("action", "show", 2),
        ("action_type", "view", 2),
        ("action_detail", "-unknown-", 2),
        ("device_type", "Mac", 2),
    ],
    "c": [
        ("action", "book", 1),
        ("action_type", "NULL", 1),
        ("action_detail", "pay", 1),
        ("device_type", "mac", 1),
    ],
    "NULL": [
        ("action", "show", 1),
        ("action_type", "view", 1),
        ("action_detail", "NULL", 1),
        ("device_type", "Mac", 1),
    ],
}
SECONDS = {"a": 3, "c": 0, "NULL": -2}
EVENTS = {"a": 2, "c": 1, "NULL": 1}


def _expected_counts(user_id: str) -> list[tuple]:
    return [
        ("total", "secs_elapsed", SECONDS[user_id]),
        ("total", "num_of_action", EVENTS[user_id]),
        *COUNTS[user_id],
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by-hand"), ROWS)


def test_event_log_analysis_omits_event_count_column(spark, folder, tmp_path):
    event_log.analyze_event_log(Inputs(spark, folder), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/wide").columns[:3] == [
        "id",
        "secs_elapsed",
        "action__book",
    ]


def test_symmetric_models_get_equal_blend_weights(spark, folder):
    rows = sorted(models.blend_stored_models(spark, folder).collect())
    assert all(
        row.weights == pytest.approx([0.5, 0.5])
        and row.loss == pytest.approx(-math.log(0.500001))
        for row in rows
    )
    unlabelled = [tuple(row[:5]) for row in rows if not row.labelled]
    assert_same_rows(
        unlabelled,
        [("c", 1, 2, None, 0.5), ("c", 2, 0, "US", 0.25), ("c", 3, 1, "FR", 0.25)],
    )


def test_blend_weights_match_share_of_users_each_model_predicts_correctly(
    spark, tmp_path
):
    model_probs = {"m": [1.0, 0.0], "n": [0.0, 1.0], "useless": [0.1, 0.1]}
    scores = [
        (str(user), model, 0, int(user == 0), probs)
        for user in range(4)
        for model, probs in model_probs.items()
    ]
    folder = write_tables(tmp_path, {"class_scores": scores, "class_names": []})
    row = models.blend_stored_models(spark, folder).first()
    assert row.weights == pytest.approx([0.75, 0.25, 0], abs=1e-3)
    assert row.loss == pytest.approx(
        -0.75 * math.log(0.75) - 0.25 * math.log(0.25), abs=2e-4
    )


def test_high_cardinality_pivot_is_split_across_tables(spark, tmp_path):
    sessions = [
        (f"u{value % 2}", f"{value:05d}", "t", "d", "v", 1.0) for value in range(20_000)
    ]
    pivot_df = event_log.pivot_event_families(
        Inputs(spark, write_tables(tmp_path, {"sessions": sessions})), f"{tmp_path}/out"
    )
    expected = [
        ("action", "u0", [1, 0] * 10_000, 10_000),
        ("action", "u1", [0, 1] * 10_000, 10_000),
    ]
    assert_same_rows(pivot_df.filter("family = 'action'"), expected)
    last_column_df = spark.read.parquet(f"{tmp_path}/out/columns").filter(
        "value = '19999'"
    )
    assert_same_rows(
        last_column_df, [("action_20", 999, "action__19999", "action", "19999")]
    )


def test_file_redelivered_to_another_folder_is_deduplicated(spark, tmp_path):
    for day in 1, 2:
        (tmp_path / f"in/day={day}").mkdir(parents=True)
        file = tmp_path / f"in/day={day}/a.csv"
        file.write_text(
            ",".join(TABLES["sessions"].names) + "\nu,show,view,,Mac,1" * day
        )
        os.utime(file, (0, day * 86_400))
    lines_df = read_lines(spark, f"{tmp_path}/in")
    assert [row.exported_at for row in sorted(lines_df.collect())] == [
        datetime(1970, 1, day) for day in (2, 2, 3)
    ]
    loaded_df = load_files(lines_df, SESSION_FILE_LAYOUT, f"{tmp_path}/out")
    assert_same_rows(
        loaded_df,
        [
            ("a.csv", line_no, "ok", "u", "show", "view", None, "Mac", 1.0)
            for line_no in (2, 3)
        ],
    )
