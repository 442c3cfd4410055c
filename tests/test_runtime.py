"""Tests for scratch storage and parallel step execution."""

import time
from types import SimpleNamespace

import pytest

from tillwater.runtime import run_in_parallel, materialize, new_scratch_path


def make_fake_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {new_scratch_path(session, "rows") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/tillwater/rows-") for path in paths)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session({}), "rows")


def test_materialized_rows_are_read_from_files(spark):
    df = materialize(spark.range(5))
    assert df.inputFiles()
    assert df.count() == 5


def test_all_steps_finish_before_a_failure_is_raised(spark):
    finished = []

    def run_slow_step():
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1 / 0, run_slow_step])
    assert finished == ["slow"]
