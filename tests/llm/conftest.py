"""Shared dataset fixtures for the corpus query tests."""

import pytest

from tests.llm.corpus import generate_documents, write_documents


@pytest.fixture(scope="session")
def docs():
    return generate_documents()


@pytest.fixture(scope="session")
def folder(tmp_path_factory, docs):
    return write_documents(tmp_path_factory.mktemp("corpus"), docs)
