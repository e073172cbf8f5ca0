from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def data_folder():
    """The path of a named test table folder."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)
