"""Shared fixtures: one local Spark session, the test-data folder, small table writers."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chanlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chanlens-tests-")
    session = local_session(
        app_name="chanlens-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def write_table(folder, name: str, columns: dict[str, tuple[pa.DataType, list]]) -> None:
    """Write one small Parquet table ``name`` into ``folder`` from typed columns."""
    arrays = {col: pa.array(values, type=dtype) for col, (dtype, values) in columns.items()}
    pq.write_table(pa.table(arrays), os.path.join(str(folder), f"{name}.parquet"))
