"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm import texts


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write corpus tables with nulls, duplicates, edge-case text and conflicting column names."""
    return texts.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), texts.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the corpus tables with no rows."""
    return texts.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])
