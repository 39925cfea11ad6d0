"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from searchtally.session import build_session

TABLES = ("search_log", "topic_messages", "archive_cells", "offset_commits", "served_counts",
          "legacy_log_bytes", "documents", "customer", "orders")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "searchtally-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_base() -> str:
    return data_dir("sf0.001")


def duck_views(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_base):
    return duck_views(small_base)


def normalize(rows):
    """Rows as sorted tuples, timestamps without zone, for order-free comparison."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, (bytes, bytearray, memoryview)):
                v = bytes(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
