"""Folder of the small tables that these tests read."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.01"
