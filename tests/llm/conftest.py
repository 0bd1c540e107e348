"""Data fixture for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return f"{data_root}/sf0.01"
