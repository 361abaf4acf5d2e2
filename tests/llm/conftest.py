"""Fixtures that provide the sample corpus as a DataFrame and as a mapping from doc_id to text."""

import pytest

from tablewright.llm.tables import read_corpus


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return read_corpus(spark, data_dir, "documents")


@pytest.fixture(scope="session")
def texts(documents):
    return dict(documents.select("doc_id", "text").collect())
