import os
import tempfile

import pytest

from newsprism.config import local_session


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="newsprism-tests", cores=8, shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="newsprism-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")
