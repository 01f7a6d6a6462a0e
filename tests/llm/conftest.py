"""Document DataFrame fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(table):
    """Return a DataFrame factory for (doc_id, text) rows that adds columns with conflicting names."""

    def create_documents_df(rows):
        return table(DOCUMENT_SCHEMA, rows).withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        )

    return create_documents_df
