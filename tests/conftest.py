"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from quarterbook.session import CHECKPOINT_DIR_KEY, ROWS_PER_TASK_KEY, build_session
from quarterbook.sources.warehouse import Warehouse
from tests import samples
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quarterbook-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("messy"), samples.generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows-per-task limit so that even small groups are too large for one task."""
    overrides = {
        ROWS_PER_TASK_KEY: 5,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield
