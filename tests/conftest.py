import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from ledgerloom.session import configured
from tests.awkward import generate_edge_case_ledger, generate_edge_case_project
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_ledger(),
        **generate_edge_case_project()
    )


@pytest.fixture(scope="session", params=["usual", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))
