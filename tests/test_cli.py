import json

import pytest

from destirank.cli import main
from destirank.sources.country_list import write_country_list
from destirank.sources.tables import Inputs
from destirank.streaming.events import EventCounter, NewValueWatcher
from destirank.streaming.users import FirstActivityCounter
from tests.awkward_tables import TEST_IDS, TRAIN_IDS


def test_report_reads_predict_output(spark, awkward_folder, tmp_path):
    write_country_list(
        Inputs(spark, awkward_folder)["countries"], f"{tmp_path}/list.json"
    )
    common_args = [
        "--data",
        awkward_folder,
        "--output",
        str(tmp_path),
        "--model",
        "naive_bayes",
    ]
    main(["predict", *common_args])
    report_args = [
        "report",
        *common_args,
        "--predictions",
        f"{tmp_path}/predictions",
        "--country-list",
        f"{tmp_path}/list.json",
    ]
    main(report_args)
    rows = spark.read.parquet(f"{tmp_path}/report").collect()
    assert sum(row.counts for row in rows) == len(TRAIN_IDS) + len(TEST_IDS)
    with pytest.raises(SystemExit):
        main([*report_args, "--model", "never_run"])


@pytest.mark.parametrize(
    ("table", "message"),
    [
        ("test_users", "lacks the required columns: country_destination"),
        ("typo", "nothing at"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, awkward_folder, tmp_path, capsys, table, message
):
    invalid_input = f"train_users={awkward_folder}/{table}.parquet"
    with pytest.raises(SystemExit):
        main(
            [
                "profile",
                "--data",
                awkward_folder,
                "--input",
                invalid_input,
                "--output",
                str(tmp_path),
            ]
        )
    assert message in capsys.readouterr().err


def test_train_uses_saved_hyperparameters(spark, awkward_folder, tmp_path):
    (tmp_path / "best.json").write_text('{"rounds": 2, "depth": 1}')
    options = ["--model", "boosting", "--settings", f"boosting={tmp_path}/best.json"]
    main(["train", "--data", awkward_folder, "--output", str(tmp_path), *options])
    settings = json.loads((tmp_path / "model/model.json").read_text())["settings"]
    assert (settings["rounds"], settings["depth"]) == (2, 1)
