"""Shared fixtures: one local Spark session, the test-data folders, DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from millrace.session import local_session


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder comes from the session's own settings; only when
    # none is set does the library make a private one for this local run.
    session = local_session("local[4]", shuffle_partitions=4, app_name="millrace-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con
