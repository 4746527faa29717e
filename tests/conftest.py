import os

import pytest

from tillcast.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("tillcast-tests", master="local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
