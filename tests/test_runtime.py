"""Test scratch storage and concurrent job execution."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.runtime import materialize, run_concurrently, scratch_folder


def mock_cluster_session(**settings):
    """Return a minimal mock of a cluster SparkSession for resolving scratch folders."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = scratch_folder(session, "step")
    second_path = scratch_folder(session, "step")
    assert (
        first_path.startswith("hdfs:///shared/siltworks/") and first_path != second_path
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session(), "step")


def test_materialize_writes_files_and_collects_metrics(spark):
    df, metrics = materialize(spark.range(5), total=F.sum("id"))
    assert metrics == {"rows": 5, "total": 10}
    assert df.inputFiles()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []

    def slow_job():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_job])
    assert finished
