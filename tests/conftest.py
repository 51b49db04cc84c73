"""Shared fixtures: one local Spark session, DuckDB over the stored tables,
and a multiset comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from clickflow.session import RECOMMENDED_CONF

TABLES = ("bronze_events", "stream_bronze_events", "silver_events", "event_landing", "funnel_stages", "country_aliases", "events")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("clickflow-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="clickflow-test-")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each stored table of a scale registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if value is None:
        return ("null",)
    return ("v", value)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_rows, sql_rows, context=""):
    left, right = normalized(spark_rows), normalized(sql_rows)
    if left != right:
        missing = [r for r in right if r not in left][:5]
        extra = [r for r in left if r not in right][:5]
        raise AssertionError(
            f"{context}: {len(left)} rows vs {len(right)} expected\n  only in result: {extra}\n  only in SQL: {missing}"
        )
