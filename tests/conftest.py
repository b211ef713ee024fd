from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.bank import write_bank_tables
from tests.support.hostile import generate_edge_case_tables
from tests.support.session import (
    CLUSTER_LIKE_CONF,
    create_local_session,
    get_sample_data_dir,
    settings,
)


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return get_sample_data_dir()


@pytest.fixture(scope="session")
def sample_bank(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_bank(tmp_path_factory) -> str:
    return write_bank_tables(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_bank_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_like(spark):
    """Configure Spark so that small inputs exercise the same code paths as large ones."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
