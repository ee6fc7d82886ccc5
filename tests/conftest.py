"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 tables.
"""

from __future__ import annotations

import os

import pytest

from tierhouse.jobs import layers
from tierhouse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def star_dir(spark, small_dir, tmp_path_factory) -> str:
    """The star schema of the sf0.01 extracts, stored as tables."""
    folder = tmp_path_factory.mktemp("star")
    for job in (layers.dim_customers, layers.dimension_products, layers.fact_sales):
        job(spark, small_dir).write.parquet(str(folder / f"{job.__name__}.parquet"))
    return str(folder)
