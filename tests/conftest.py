"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and the small ``odd`` copy with NULLs, repeats and repeated keys) comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from shelfrank.session import NOW_KEY, RUN_DATE_KEY, build_session
from shelfrank.sources.tables import TABLES, table_path


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="shelfrank-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # The clock that the jobs' SQL statements assume.
    session.conf.set(RUN_DATE_KEY, "2026-06-30")
    session.conf.set(NOW_KEY, "2026-06-30 10:30:00")
    yield session
    session.stop()


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
