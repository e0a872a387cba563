import gzip
import json

import pytest
from pyspark.errors import PySparkException

from destirank.runtime.bounded import create_small_table
from destirank.schema import SESSIONS, TRAIN_USERS
from destirank.sources.country_list import read_country_list
from destirank.sources.csv_files import scan_csv
from destirank.sources.deliveries import (
    SESSION_FILE_LAYOUT,
    find_header_mismatches,
    read_lines,
)
from destirank.sources.tables import MissingInputError, read_table
from tests.support import assert_same_rows

HEADER = ",".join(SESSIONS.names)


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "x.csv").write_text(
        'whole,fraction,text,gap\n1,1,1,NA\n-2,2.5e1,"a, ""b""",\nNULL,nan, NA,n/a\n'
    )
    df = scan_csv(spark, str(tmp_path / "x.csv"))
    assert dict(df.dtypes) == {
        "whole": "bigint",
        "fraction": "double",
        "text": "string",
        "gap": "double",
    }
    assert_same_rows(
        df, [(1, 1.0, "1", None), (-2, 25.0, 'a, "b"', None), (None, None, " NA", None)]
    )


def test_declared_schema_overrides_inference_and_raises_on_invalid_value(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n007,1,,,,3\n")
    assert_same_rows(
        read_table(spark, str(tmp_path), SESSIONS),
        [("007", "1", None, None, None, 3.0)],
    )
    (tmp_path / "b.csv").write_text(f"{HEADER}\nu1,,,,,soon\n")
    with pytest.raises(
        PySparkException, match="secs_elapsed expects double but holds: soon"
    ):
        read_table(spark, str(tmp_path), SESSIONS).collect()


def test_read_table_reports_missing_column(spark, small_folder):
    with pytest.raises(
        MissingInputError, match="required columns: country_destination"
    ):
        read_table(spark, f"{small_folder}/test_users.parquet", TRAIN_USERS)


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 401)]
    (tmp_path / "a+b 1.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    expected = [
        (file.name, line_no, text)
        for file in tmp_path.iterdir()
        for line_no, text in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).drop("exported_at"), expected)


def test_header_mismatches_report_column_position(spark):
    headers = {
        "good": HEADER.replace("action,", '"action",'),
        "renamed": HEADER.replace("user_id", "id"),
        "long": f"{HEADER},x",
    }
    rows = [(name, 1, text) for name, text in headers.items()]
    lines_df = create_small_table(
        spark, rows * 2, "file_name string, line_no bigint, line_text string"
    )
    assert_same_rows(
        find_header_mismatches(lines_df, SESSION_FILE_LAYOUT),
        [("renamed", 0, "user_id", "id"), ("long", 6, None, "x")],
    )


def test_country_list_is_indexed_in_file_order(spark, tmp_path):
    records = [
        {"alpha-2": "NA", "alpha-3": "NAM", "region": {"code": 2}},
        {"alpha-3": "FRA", "alpha-2": "FR"},
    ]
    (tmp_path / "list.json").write_text(json.dumps(records, indent=1))
    assert_same_rows(
        read_country_list(spark, str(tmp_path / "list.json")),
        [(0, "NA", "NAM"), (1, "FR", "FRA")],
    )
