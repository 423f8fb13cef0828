import os
from pathlib import Path

import pytest

from rooftally.session import build_session
from rooftally.sources.warehouse import Warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Scratch space falls back to this directory when spark.checkpoint.dir is unset.
    scratch_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("scratch"))}
    session = build_session(min(8, os.cpu_count() or 1), scratch_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
