"""Shared corpus fixtures."""

import pytest

from tests.llm.corpus import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def corpora(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_dir / "sf0.01"),
        "odd": write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }
