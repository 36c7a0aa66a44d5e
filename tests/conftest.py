import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def local_session(*args, **kwargs):
    from berkas.session import local_session as make

    return make(*args, **kwargs)


def data_dir(name: str) -> str:
    """A table folder below TEST_DATA_DIR (which has no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="berkas-test-ckpt-")
    session = local_session(cores=8, shuffle_partitions=8, app="berkas-tests", checkpoint=checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="berkas-test-")
