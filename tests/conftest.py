"""Shared fixtures: one local Spark session, table folders and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = ("flow_log", "fw_lines", "watch_requests", "saved_searches")


def data_dir() -> Path:
    """Folder holding the table sets; taken from TEST_DATA_DIR, with no default."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowsight-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("flowsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's shared folders when named; otherwise scratch folders of this run.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("spark.flowsight.outputDir", f"{scratch}/outputs")
    yield session


def table_folder(name: str) -> str:
    return str(data_dir() / name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), 9) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise(tuple(r) for r in df.collect())


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, normalise(rel.fetchall())


def assert_same_rows(df, folder: str, sql: str) -> None:
    got_cols, got = spark_rows(df)
    want_cols, want = sql_rows(folder, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    mismatched = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatched, mismatched[:5]
