import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from lakestar.session import WAREHOUSE_CONF, local_session

    s = local_session(app="lakestar-tests")
    scratch = tempfile.mkdtemp(prefix="lakestar-tests-")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    s.conf.set(WAREHOUSE_CONF, scratch + "/warehouse")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="lakestar-case-")
