"""Test batch job outputs and recovery after interruptions and reruns."""

import json
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from destirank.ml.preparation import FeatureMatrix, Preprocessor
from destirank.operators.aggregates import unpivot_counts
from destirank.plans import deliveries, event_log, features, profile
from destirank.queries.deliveries import (
    CURRENT_USERS_SQL,
    LOADED_USERS_SQL,
    REFRESHED_COUNTS_SQL,
)
from destirank.queries.events import FREQUENT_VALUE_COUNTS_SQL, SESSION_FEATURES_SQL
from destirank.queries.profiling import USER_PROFILE_SQL
from destirank.runtime import files
from destirank.schema import MODEL_INPUTS
from destirank.sources.deliveries import USER_FILE_LAYOUT
from destirank.sources.tables import Inputs
from tests.awkward_tables import TEST_IDS, TRAIN_IDS
from tests.support import assert_matches_sql, assert_same_rows


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def inputs(spark, awkward_folder) -> Inputs:
    return Inputs(spark, awkward_folder)


def read_unpivoted(spark, output: Path, table: str, keys: list[str]):
    wide_df = spark.read.parquet(f"{output}/{table}")
    column_mapping_df = spark.read.parquet(f"{output}/columns").where(
        f"table_name = '{table}'"
    )
    return unpivot_counts(wide_df, keys).join(column_mapping_df, "column_name")


def test_unpivoted_wide_table_matches_feature_counts(spark, inputs, tmp_path):
    counts_df = event_log.build_session_features(inputs, str(tmp_path))
    unpivoted = read_unpivoted(spark, tmp_path, "wide", ["cohort", "id"])
    unpivoted = unpivoted.select("cohort", "id", "family", "value", "num").collect()
    assert (
        len(unpivoted)
        == (len(TRAIN_IDS) + len(TEST_IDS))
        * spark.read.parquet(f"{tmp_path}/columns").count()
    )
    assert_same_rows(
        [row for row in unpivoted if row.num or row.family == "total"], counts_df
    )


def test_event_log_analysis_writes_null_ratios_and_frequent_value_tables(
    spark, inputs, tmp_path
):
    event_log.analyze_event_log(inputs, str(tmp_path))
    null_ratios = dict(
        spark.read.parquet(f"{tmp_path}/gaps")
        .groupBy("stage")
        .agg(F.max("null_ratio"))
        .collect()
    )
    assert null_ratios["raw"] > null_ratios["filled"] == 0
    family_dfs = [
        read_unpivoted(spark, tmp_path, f"frequent_{name}", ["id"])
        for name in ("action", "action_detail")
    ]
    counts_df = (
        family_dfs[0].union(family_dfs[1]).select("family", "id", "value", "num")
    )
    assert_matches_sql(counts_df, FREQUENT_VALUE_COUNTS_SQL, inputs.folder)


def test_csv_parsing_matches_pandas(spark, small_folder, tmp_path):
    csv_paths = {name: f"{tmp_path}/{name}.csv" for name in MODEL_INPUTS}
    for name, path in csv_paths.items():
        duckdb.execute(
            f"COPY (FROM '{small_folder}/{name}.parquet') TO '{path}' (HEADER)"
        )
        dtypes = {"date_first_booking": "string", "signup_flow": "Int64"}
        pd.read_csv(path, dtype=dtypes).to_parquet(f"{tmp_path}/{name}.parquet")
    inputs = Inputs(spark, locations=csv_paths)
    assert_matches_sql(
        event_log.build_session_features(inputs, f"{tmp_path}/a"),
        SESSION_FEATURES_SQL,
        str(tmp_path),
    )
    assert_matches_sql(
        profile.profile_inputs(inputs, f"{tmp_path}/b"), USER_PROFILE_SQL, str(tmp_path)
    )


def test_saved_preprocessor_reproduces_stored_features(spark, inputs, tmp_path):
    features.write_features(inputs, str(tmp_path))
    preprocessor = Preprocessor.load(spark, f"{tmp_path}/preparation")
    users_df = inputs["test_users"].withColumns(
        {"cohort": F.lit("test"), "date_first_booking": F.lit("2030-01-01")}
    )
    recomputed_df = preprocessor.scale(
        preprocessor.encode(users_df, preprocessor.encode_events(inputs["sessions"]))
    )
    assert_same_rows(recomputed_df, spark.read.parquet(f"{tmp_path}/test"))


def test_extra_user_columns_are_encoded_by_data_type(inputs):
    train_df = inputs["train_users"].withColumns(
        {"visits": F.length("id"), "plan": F.lit("free")}
    )
    names = [
        feature.name
        for feature in FeatureMatrix.fit(
            train_df, inputs["sessions"]
        ).preparation.features
    ]
    assert names[:4] == ["age", "signup_flow", "visits", "account_year"]
    assert "plan=free" in names


def test_folder_load_matches_line_table_and_is_idempotent(spark, inputs, tmp_path):
    (tmp_path / "drop").mkdir()
    for line in sorted(inputs["user_csv_lines"].distinct().collect()):
        with open(tmp_path / "drop" / line.file_name, "a", encoding="utf-8") as file:
            file.write(line.line_text + "\n")
    lines_df = Inputs(spark, locations={"user_csv_lines": f"{tmp_path}/drop"})[
        "user_csv_lines"
    ]
    for _ in range(2):
        loaded_df = deliveries.load_files(lines_df, USER_FILE_LAYOUT, f"{tmp_path}/out")
    assert_matches_sql(loaded_df, LOADED_USERS_SQL, inputs.folder)
    assert (
        spark.read.parquet(f"{tmp_path}/out/accepted").count()
        == loaded_df.where("status = 'ok'").count()
    )
    rejected_df = loaded_df.where("status != 'ok'").join(
        lines_df, ["file_name", "line_no"]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df, rejected_df.select("file_name", "line_no", "status", "line_text")
    )
    assert {
        row.file_name
        for row in spark.read.parquet(f"{tmp_path}/out/header_mismatches").collect()
    } == {"late.csv"}


@pytest.mark.parametrize(
    ("kind", "start", "delivered", "sql"),
    [
        (deliveries.UserTable, "train_users", "user_csv_lines", CURRENT_USERS_SQL),
        (
            deliveries.EventCountTable,
            "sessions",
            "session_csv_lines",
            REFRESHED_COUNTS_SQL,
        ),
    ],
    ids=["users", "event counts"],
)
def test_merges_are_atomic_idempotent_and_order_independent(
    spark, inputs, tmp_path, monkeypatch, kind, start, delivered, sql
):
    def raise_interruption(*_: object) -> None:
        raise SimulatedInterruption

    table = kind(spark, str(tmp_path))
    lines_df = inputs[delivered]
    table.seed(inputs[start])
    table.merge(lines_df.where("file_name = 'a.csv' AND line_no < 70"))
    committed_rows = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "write_text", raise_interruption)
        table.merge(lines_df.where("file_name = 'B.csv'"))
    assert_same_rows(table.read(), committed_rows)

    reopened_table = kind(spark, str(tmp_path))
    reopened_table.seed(inputs[start])
    reopened_table.merge(lines_df.where("file_name != 'late.csv'"))
    reopened_table.merge(lines_df.where("file_name IN ('late.csv', 'b.csv')"))
    assert_matches_sql(reopened_table.read(), sql, inputs.folder)
    quarantined_rows = reopened_table.store.read("quarantine").collect()
    assert len(quarantined_rows) == len(set(quarantined_rows)) > 0
