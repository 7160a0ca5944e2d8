"""Working folders come from the session's shared checkpoint setting."""

from __future__ import annotations

import os

from hostpulse.session import checkpoint_root, run_folder


def test_checkpoint_root_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")


def test_each_run_gets_a_new_folder_under_the_root(spark):
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    root = checkpoint_root(spark)
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
    assert os.path.isdir(first) and os.path.isdir(second)


def test_cluster_session_without_shared_folder_is_refused(monkeypatch, spark):
    import pytest

    class Context:
        master = "yarn"

        @staticmethod
        def getCheckpointDir():
            return None

    class Conf:
        @staticmethod
        def get(key, default=None):
            return default

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError):
        checkpoint_root(Session())
