"""Fixtures that provide corpus table folders for testing the training-data queries."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def given_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return corpus.write_tables(
        tmp_path_factory.mktemp("awkward-corpus"), corpus.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session", params=["given_corpus", "awkward_corpus"])
def corpus_folder(request) -> str:
    return request.getfixturevalue(request.param)
