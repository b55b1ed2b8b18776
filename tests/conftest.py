from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from mailsift.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="mailsift-tests")
    yield session
    session.stop()


def _data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def sf001():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return _data_dir("odd")


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def mail_dir(request):
    return _data_dir(request.param)
