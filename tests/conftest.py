import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from wardflow.session import build_session
    s = build_session("local[*]", app="wardflow-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    from tests.support import data_root
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="wardflow-test-")
