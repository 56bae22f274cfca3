import os
import tempfile

import pytest

from custlens.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="custlens-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="custlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="custlens-test-out-")
