import os

import pytest

from viewlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "viewlens-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
