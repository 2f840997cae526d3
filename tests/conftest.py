"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the test tables (sf0.001, sf0.01, sf0.1, odd) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ["shop_events", "clean_event_log", "price_predictions", "purchase_scores"]


def data_dir(name: str) -> str:
    """A test table folder under TEST_DATA_DIR; skips the test when it is absent."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cartwheel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project's tables of `folder` as views."""
    con = duckdb.connect()
    for table in PROJECT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, places: int = 6):
    """Comparable form of a result value: rounded floats, tuples for arrays."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, bool):
        return int(value)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def spark_bag(df) -> tuple[list[str], list]:
    return df.columns, as_bag(df.collect())


def sql_bag(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, as_bag(cur.fetchall())
