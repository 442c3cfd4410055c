import os

import pytest

from tests.helpers import LARGE_DATA_CONF, create_session
from tests.stops import FaultInjector
from tillwater.plans.lake import Lake
from tillwater.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session with automatic broadcasts disabled, so jobs use their large-data code paths."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the dataset sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def stops():
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield FaultInjector(monkeypatch)
