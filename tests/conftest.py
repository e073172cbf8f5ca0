"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cardscope.session import local_session
from cardscope.sources.store import TableStore


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # Python workers import the package too.
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [repo, os.environ.get("PYTHONPATH")]))
    settings = {"spark.sql.shuffle.partitions": "8"}
    session = local_session(4, "cardscope-tests", settings)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # Only when the deployment names no shared folder: use a scratch one.
        session.stop()
        settings["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="cardscope-tests-")
        session = local_session(4, "cardscope-tests", settings)
    yield session
    session.stop()


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
