"""Shared data directory fixture for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the sample corpus directory: 1,000 documents in four languages, their labels and some pages."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
