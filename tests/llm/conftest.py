"""Shared fixtures that provide small test corpora."""

import pytest

from rainspark.session import create_local_dataframe
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return `EDGE_CASE_ROWS` with extra columns that collide with operators' internal names."""
    docs = create_local_dataframe(
        spark, EDGE_CASE_ROWS, "doc_id long, text string, lang string"
    )
    return with_clashing_columns(docs, CLASHING_NAMES)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
