"""Shared fixtures: one local Spark session, the test-table folders, DuckDB."""

from __future__ import annotations

import inspect
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ordermart.plans import queries
from ordermart.sources.raw import ORDER_UPDATES, RAW_TABLES


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """One table folder under TEST_DATA_DIR; the optional ``odd`` copy may be absent."""
    path = os.path.join(data_root(), name)
    if name == "odd" and not os.path.isdir(path):
        pytest.skip("the odd copy of the tables (NULLs, repeated rows and keys) is not present")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="ordermart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir"):
        ckpt = os.path.join(scratch, "checkpoints")
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="ordermart-test-")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw exports of ``folder`` as views under their names."""
    con = duckdb.connect()
    for t in (*RAW_TABLES, ORDER_UPDATES):
        if not os.path.exists(f"{folder}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def query_names() -> list[str]:
    """Names of all queries (public functions of ``ordermart.plans.queries`` taking spark, source_dir)."""
    out = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out.append(name)
    return sorted(out)
