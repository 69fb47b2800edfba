"""The folder for written tables: from the session, or temporary for local sessions only."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from reelhouse.session import work_dir


class Context:
    """The part of a Spark context that names folders."""

    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


@pytest.mark.parametrize("master", ["local", "local[8]"])
def test_local_session_gets_one_folder(master):
    session = SimpleNamespace(conf={}, sparkContext=Context(master))
    assert work_dir(session) == work_dir(session) == session.sparkContext.folder


@pytest.mark.parametrize("master", ["local-cluster[2,1,1024]", "yarn", "spark://host:7077"])
def test_cluster_must_name_its_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(conf={}, sparkContext=Context(master)))


def test_named_folder_is_used():
    assert work_dir(SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=Context("yarn"))) == "hdfs:///x"
