import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="loanbook-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(work_dir):
    from loanbook.session import local_session
    s = local_session("loanbook-tests", cores=4, shuffle_partitions=8, checkpoint_dir=f"{work_dir}/checkpoints")
    yield s
    s.stop()
