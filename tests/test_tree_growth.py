"""Test that trees trained in shared passes match MLlib regardless of partitioning."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from dwellscope import workspace
from dwellscope.workspace import RollingCache

FEATURE_COLUMNS = ["a", "b", "c"]
NUM_ROWS = 3000


def test_rolling_cache_retains_one_checkpoint_and_cleans_up_on_exit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "UPDATES_PER_CHECKPOINT", 2)
    with RollingCache(spark, spark.sparkContext.parallelize([1, 2], 2)) as cache:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        initial_paths = set(checkpoint_dir.iterdir())
        for step in range(1, 6):
            cache.update(np.negative)
            assert cache.run(lambda rdd: rdd.sum()) == 3 * (-1) ** step
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
