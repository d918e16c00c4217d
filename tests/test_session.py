"""Test the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillflow.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_shared_dir,
    short_lived_work,
    run_concurrently,
)


def _get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_short_lived_work_cleans_up_only_its_own_results(spark):
    retained_df = materialize(spark.range(3))
    with pytest.raises(OSError), short_lived_work(spark):
        (temp_dir,) = run_concurrently(
            spark, lambda: _get_input_dir(materialize(spark.range(3)))
        )
        assert temp_dir.exists()
        raise OSError("power cut")
    assert not temp_dir.exists()
    assert retained_df.count() == 3
    assert _get_input_dir(retained_df).is_relative_to(
        urlparse(get_shared_dir(spark)).path
    )


def test_cluster_never_falls_back_to_local_directory():
    def make_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_cluster_session({}))
