import os

import pytest

from salesfloor.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder comes from the session's settings; when none is
    # set, the library makes a private one for a local session.
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4", "spark.driver.memory": "4g"}
    session = build_session("salesfloor-tests", master="local[4]", **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
