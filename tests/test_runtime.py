"""Test scratch directory selection, concurrent actions and session defaults."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from starword.runtime import scratch
from starword.runtime.session import SQL_DEFAULTS, build_session, run_concurrently


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {scratch.CHECKPOINT_SETTING: configured_dir}
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("yarn", "hdfs:///checkpoints")
    scratch.get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(mock_session_without_checkpoint_dir(master, None))


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]", None)
    scratch.get_scratch_root(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_materialize_to_parquet_writes_under_scratch_root(spark):
    materialized_df = scratch.materialize_to_parquet(spark.range(3))
    scratch_root = scratch.get_scratch_root(spark).split(":")[-1]
    assert materialized_df.count() == 3 and all(
        scratch_root in file for file in materialized_df.inputFiles()
    )


def test_concurrent_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "reports")
    try:
        results = run_concurrently(
            spark, [lambda: sc.getLocalProperty("team"), lambda: 2]
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == ["reports", 2]


def test_explicit_config_overrides_session_defaults(spark):
    overridden_key, *other_keys = SQL_DEFAULTS
    spark.conf.set(overridden_key, "mine")
    try:
        session = build_session()
        assert session.conf.get(overridden_key) == "mine"
        assert all(session.conf.get(key) == SQL_DEFAULTS[key] for key in other_keys)
    finally:
        spark.conf.set(overridden_key, SQL_DEFAULTS[overridden_key])
