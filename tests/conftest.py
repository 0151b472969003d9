"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from martwright import Warehouse
from tests.support.odd_export import write_edge_case_export
from tests.support.spark import build_test_session


@pytest.fixture(scope="session")
def spark():
    return build_test_session()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
