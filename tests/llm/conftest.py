"""Document DataFrame fixtures for the corpus tests."""

import pytest

from newsrisk.llm.queries import read_documents
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with output and intermediate columns."""
    return create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, data_dir):
    return read_documents(spark, data_dir)
