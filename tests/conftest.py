import os

import pytest

from enrichlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", app_name="enrichlab-tests", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
