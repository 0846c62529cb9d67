import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.cases import build_case_tables
from tests.support.session import create_local_session
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset large enough to test the accuracy of estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def cases_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("cases"), **build_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet and contains a space."""
    return str(tmp_path / "out put")
