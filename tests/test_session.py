"""Tests for the checkpoint and scratch directories that hold intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from serieslake.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_path,
    get_shared_dir,
)


class FakeSparkContext(SimpleNamespace):
    folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, directory):
        self.folder = directory


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(conf=conf, sparkContext=FakeSparkContext(master=master))


def test_scratch_path_is_unique_and_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch_path(session, "lake").startswith("hdfs:///shared/lake-")
    assert scratch_path(session, "lake") != scratch_path(session, "lake")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_session(master, {}))


def test_local_mode_reuses_one_temp_dir():
    session = make_fake_session("local[2]", {})
    assert Path(get_shared_dir(session)).is_dir()
    assert get_shared_dir(session) == get_shared_dir(session)


def test_checkpoint_writes_files_and_is_idempotent(spark):
    checkpointed = checkpoint(spark.range(10))
    assert checkpoint(checkpointed) is checkpointed and checkpointed.count() == 10
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("part-*")
    )
