import os

import pytest

from kerbside.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="kerbside-tests")
