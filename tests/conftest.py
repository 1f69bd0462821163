"""Shared fixtures: one local Spark session, the table folders, and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["price", "products_for_stat", "city", "product", "rs_city", "demography",
          "countries", "price_lines"]


def data_dir(scale: str) -> str:
    """Folder holding the tables of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("citylens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citylens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def bag(rows, digits: int = 9) -> Counter:
    """Rows as a multiset, floats rounded to ``digits`` so summation order does not matter."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, sql: str, base_dir: str, digits: int = 9) -> None:
    """Spark result and DuckDB SQL agree as multisets of rows, column order as in ``df``."""
    got = bag([tuple(r) for r in df.collect()], digits)
    con = duck(base_dir)
    rel = con.sql(sql)
    cols = df.columns
    want_rows = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    want = bag(want_rows, digits)
    assert set(rel.columns) == set(cols), (rel.columns, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
