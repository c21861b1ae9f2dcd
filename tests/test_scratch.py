"""Intermediate results are written to the shared scratch directory, never to node-local storage on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hexleaf import scratch


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_temporary_staging_cleans_up_only_its_own_directory(spark):
    retained_df = scratch.stage_as_parquet(spark.range(3))
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "hexleaf")
    paths_before = set(scratch_dir.iterdir())
    with scratch.staging(spark) as stage:
        assert (
            stage(stage(retained_df)).count() == 3
            and len(set(scratch_dir.iterdir()) - paths_before) == 1
        )
    assert set(scratch_dir.iterdir()) == paths_before and retained_df.count() == 3
