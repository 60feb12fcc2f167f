import pytest

from tests.llm.corpus import odd_documents
from tillroll.sources.scratch import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(odd_documents(spark), "odd-documents")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0), "no-documents")
