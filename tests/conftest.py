import os
import uuid
from pathlib import Path

import pytest

from hitledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a path with a space and an unusual time zone to verify that neither affects results.
    base_dir = tmp_path_factory.mktemp("spark") / "shared folder"
    session = build_session(
        "hitledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table() -> str:
    """Return a unique table name."""
    return f"t_{uuid.uuid4().hex}"
