import os

import pytest

from ledgerflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, shuffle_partitions=4, app="ledgerflow-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def table_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
