"""Tests for scratch directories and temporary session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ridecast.session import run_concurrently, session_settings
from ridecast.sources import workspace


def test_scratch_space_uses_shared_folder_and_cleans_up_only_its_own_dirs(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    (shared_dir / "ridecast-table-of-someone-else").mkdir()
    initial_paths = set(shared_dir.iterdir())

    with workspace.scratch_space(spark):
        materialized_df = workspace.materialize(spark.range(3))
        with workspace.scratch_space(spark):
            run_concurrently(spark, lambda: workspace.materialize(materialized_df))
            assert len(set(shared_dir.iterdir()) - initial_paths) == 2
        assert materialized_df.count() == 3
        assert materialized_df.inputFiles() and all(
            str(shared_dir) in file for file in materialized_df.inputFiles()
        )

    assert set(shared_dir.iterdir()) == initial_paths


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert {key: spark.conf.get(key) for key in overrides} == original_settings
