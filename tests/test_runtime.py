from types import SimpleNamespace

import pytest

from destirank.runtime.bounded import (
    MAX_BROADCAST_BYTES_KEY,
    SizeLimitExceededError,
    broadcast_if_small,
    collect_bounded,
)
from destirank.runtime.scratch import materialize, get_shared_folder
from destirank.runtime.session import temporary_default_settings
from tests.support import get_executed_plan


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(SizeLimitExceededError, match="more than 4 numbers"):
        collect_bounded(spark.range(5), 4, "numbers")


def test_broadcasts_only_tables_within_size_limit(spark, settings):
    def join_with_broadcast_limit(max_bytes: int):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                MAX_BROADCAST_BYTES_KEY: max_bytes,
            }
        )
        return spark.range(50).join(broadcast_if_small(spark.range(20)), "id")

    broadcast_join_df = join_with_broadcast_limit(1_000)
    shuffle_join_df = join_with_broadcast_limit(10)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert broadcast_join_df.count() == shuffle_join_df.count() == 20


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_local_session_falls_back_to_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: "set")
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/lake/warehouse"}, sparkContext=context
    )
    assert get_shared_folder(session) == "file:/lake/warehouse/_checkpoints"


def test_temporary_defaults_respect_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with temporary_default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
