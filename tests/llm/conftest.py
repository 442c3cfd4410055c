import pytest

from tests.helpers import LARGE_DATA_CONF, create_session
from tillwater.llm.queries import load_multilingual_codec


@pytest.fixture(scope="session")
def cluster(spark):
    """A session that mimics a large job: no automatic broadcasts or AQE partition coalescing."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return create_session(spark, LARGE_DATA_CONF | no_coalesce_conf)


@pytest.fixture(scope="session")
def codec(spark):
    return load_multilingual_codec(spark)
