import os

import pytest

from candela.session import local_session


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
