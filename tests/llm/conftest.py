"""Fixtures for the corpus tests."""

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, make_document_rows


@pytest.fixture
def documents(table):
    """Return a factory, ``documents(texts)``, that creates a documents DataFrame with IDs starting at 0."""
    return lambda texts: table(make_document_rows(texts), DOCUMENTS_SCHEMA)
