import pytest

from tests.llm.corpus import edge_case_corpus, write_corpus


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    """Use fewer shuffle partitions to reduce task overhead on these small tables."""
    set_conf("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("awkward-corpus"), **edge_case_corpus())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(set_conf):
    """Disable broadcast joins and partition coalescing so that joins run as they would on large tables."""
    set_conf("spark.dosetally.broadcastLimitBytes", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
