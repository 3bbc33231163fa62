from __future__ import annotations

import pytest

from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request, data_dir) -> str:
    """Return the corpus directory, parametrized over the sample, edge-case and empty corpora."""
    return (
        str(data_dir / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_corpus")
    )
