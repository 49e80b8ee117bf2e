"""Tests for session configuration and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from racklens.scratch import materialize, shared_folder, workspace


def test_workspace_cleans_up_only_its_own_files(spark):
    existing_df = materialize(spark.range(1))
    with workspace(spark):
        temp_files = [
            Path(urlparse(file).path) for file in materialize(existing_df).inputFiles()
        ]
        assert all(map(Path.exists, temp_files))
    assert (
        not any(map(Path.exists, temp_files)) and materialize(existing_df).count() == 1
    )


def make_fake_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x/racklens"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session({}))
