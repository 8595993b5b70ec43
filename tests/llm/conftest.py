import pytest

from ledgerloom.llm.corpus import read_table
from tests.llm.samples import make_edge_case_documents


@pytest.fixture(scope="session")
def corpus(spark, usual):
    return read_table(spark, usual, "documents")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    return dict(corpus.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int")
