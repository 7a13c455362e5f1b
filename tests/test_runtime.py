from __future__ import annotations

from unittest import mock

import pytest

from brisa.runtime import new_scratch_dir, get_checkpoint_dir, run_concurrently


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    mock_spark = mock.Mock(conf={"spark.checkpoint.dir": "hdfs://shared/scratch/"})
    assert new_scratch_dir(mock_spark).startswith("hdfs://shared/scratch/brisa-")
    assert new_scratch_dir(mock_spark) != new_scratch_dir(mock_spark)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    mock_spark = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
