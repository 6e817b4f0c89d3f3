import os

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="encore-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
