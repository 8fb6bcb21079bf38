from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martlet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


TABLES = ["flights", "airlines", "airports", "trip_lines", "copy_lines", "game_lookups", "item_changes", "promos",
          "player_changes", "game_sessions", "purchases", "payments"]


def _norm(value):
    from decimal import Decimal

    if isinstance(value, float):
        return "nan" if value != value else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="session")
def same_as_sql():
    """Assert a DataFrame equals a DuckDB query over a data folder's tables (order ignored)."""
    import duckdb

    connections: dict[str, object] = {}

    def check(df, sql: str, folder: str) -> None:
        con = connections.get(folder)
        if con is None:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            connections[folder] = con
        expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
        got = rows_of(df)
        assert len(got) == len(expected)
        assert got == expected

    return check
