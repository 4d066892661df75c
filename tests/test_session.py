"""Where runs keep their working folders."""

from __future__ import annotations

import types

import pytest

from flightlake.session import checkpoint_root, run_dir


def _session(master: str, setting: str | None, context_dir: str | None = None):
    """A stand-in session with just the parts the checkpoint lookup reads."""
    installed = []
    context = types.SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: installed[-1] if installed else context_dir,
        setCheckpointDir=installed.append,
    )
    conf = types.SimpleNamespace(get=lambda key, default=None: setting if setting is not None else default)
    return types.SimpleNamespace(conf=conf, sparkContext=context), installed


def test_the_cluster_setting_is_used():
    spark, installed = _session("yarn", "hdfs://shared/checkpoints/", "hdfs://shared/checkpoints/x")
    assert checkpoint_root(spark) == "hdfs://shared/checkpoints"
    assert installed == []


def test_a_cluster_without_the_setting_is_refused():
    spark, _ = _session("yarn", None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(spark)


def test_a_local_session_without_the_setting_gets_its_own_folder():
    spark, installed = _session("local[2]", None)
    root = checkpoint_root(spark)
    assert installed == [root]
    assert run_dir(spark, "a") != run_dir(spark, "a")
