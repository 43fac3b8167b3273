"""Tests for the CLI and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from barwright.__main__ import main
from barwright.runtime import get_shared_dir


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Sharpe, Sortino and Calmar" in capsys.readouterr().out


def test_shared_dir_on_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(config: dict) -> SimpleNamespace:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=config)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
