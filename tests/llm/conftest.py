import pytest

from tests.llm.support import make_edge_case_documents, write_corpus


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use multiple shuffle partitions, but keep the count low because the test tables are small."""
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (7, None),
        (None, 0),
        (2**63 - 1, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), make_edge_case_documents(), labels
    )
