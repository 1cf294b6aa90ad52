"""Tests that intermediate results are written to the cluster's configured checkpoint directory."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from aerolake.session import (
    CHECKPOINT_SETTING,
    fallback_settings,
    materialize,
    get_shared_dir,
    stage,
)


def mock_session_without_folder(master):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf={})


def test_checkpoints_and_staged_data_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    checkpointed_df = materialize(spark.range(5))
    assert stage(checkpointed_df).count() == 5
    assert {
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - existing_paths
    } == {"rdd", "stage"}


def test_local_mode_falls_back_to_temp_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = mock_session_without_folder("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        *map(str, tmp_path.iterdir())
    )


def test_cluster_without_checkpoint_directory_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_session_without_folder("yarn"))


def test_fallback_settings_preserve_session_config_and_are_unset_on_exit(
    spark, configure
):
    configure("example.chosen", "theirs")
    with fallback_settings(spark, {"example.chosen": "ours", "example.open": "ours"}):
        assert (spark.conf.get("example.chosen"), spark.conf.get("example.open")) == (
            "theirs",
            "ours",
        )
    assert (spark.conf.get("example.chosen"), spark.conf.get("example.open", None)) == (
        "theirs",
        None,
    )
