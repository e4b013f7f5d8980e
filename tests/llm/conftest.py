"""Shared corpus fixtures."""

import pytest

from tests.llm.corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def corpora(data_root, tmp_path_factory):
    """Return the paths of the sample, edge-case and empty corpora, keyed by name."""
    return {
        "sample": f"{data_root}/sf0.001",
        "odd": write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_corpus()),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, corpora):
    """Parametrize a test over all corpus folders."""
    return corpora[request.param]
