"""Shared fixtures for the corpus tables and tokenizer files."""

import os
from pathlib import Path

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def made_up_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module", params=["made_up", "given"])
def corpus(request, made_up_corpus):
    """Return the corpus table directory, parametrized over synthetic edge-case data and the provided dataset."""
    if request.param == "made_up":
        return made_up_corpus
    return str(
        request.getfixturevalue("data_root")
        / request.config.getoption("--scale", "sf0.001")
    )


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
