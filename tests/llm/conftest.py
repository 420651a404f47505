import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
