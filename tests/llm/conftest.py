import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
