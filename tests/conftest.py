import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tradecast.session import build_session

    extra = {}
    if not os.environ.get("SPARK_CONF_DIR") and not _configured_checkpoint():
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tradecast-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _configured_checkpoint() -> bool:
    from pyspark import SparkConf

    return bool(SparkConf().get("spark.checkpoint.dir", None))


@pytest.fixture(scope="session")
def sf001():
    from tests.support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.support import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
