import os
import tempfile

import pytest

from ledgerline.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 exports."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small export with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[4]",
        app_name="ledgerline-tests",
        shuffle_partitions=8,
        conf={
            "spark.driver.memory": "4g",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        path = os.path.join(scratch, "checkpoints")
        session.sparkContext.setCheckpointDir(path)
    yield session
    session.stop()
