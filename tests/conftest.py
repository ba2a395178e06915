import os

import pytest

from courtline.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "courtline-tests", shuffle_partitions=8)
    # Tests run locally: when the session names no shared checkpoint folder,
    # a private one stands in for it.
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir(data_root):
    """The smallest scale: quick enough to run every query."""
    return os.path.join(data_root, "sf0.001")
