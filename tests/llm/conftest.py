import pytest

from beatwatch.llm import queries
from tests.llm import corpora


@pytest.fixture(scope="package", autouse=True)
def few_partitions(configured):
    with configured({"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpora.create_documents_df(spark, corpora.make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample(spark, small_data):
    """Return a function that loads a sample table by name."""
    return lambda name: queries.table(spark, small_data, name)
