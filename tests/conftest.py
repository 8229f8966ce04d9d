"""Shared fixtures: a local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("purchases", "log_lines", "score_requests", "watched_customers", "customer_profiles")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spendcast-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("spendcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize(v):
    """A comparable form of a cell from Spark or DuckDB."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool | str):
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list | tuple):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, int | float | decimal.Decimal):
        return round(float(v), 6) + 0.0
    return v


def spark_rows(df) -> list[str]:
    return sorted(repr(tuple(normalize(x) for x in r)) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[str]]:
    d = con.execute(sql).fetchdf()
    rows = []
    for r in d.itertuples(index=False):
        cells = []
        for x in r:
            if x is not None and not isinstance(x, list | tuple | str) and not hasattr(x, "tolist") and pd.isna(x):
                x = None
            cells.append(normalize(x))
        rows.append(repr(tuple(cells)))
    return sorted(rows), list(d.columns)


def assert_matches_sql(df, con, sql: str) -> None:
    expected, columns = sql_rows(con, sql)
    assert df.columns == columns
    got = spark_rows(df)
    if got != expected:
        only_got = sorted(set(got) - set(expected))[:5]
        only_exp = sorted(set(expected) - set(got))[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in job: {only_got}; only in SQL: {only_exp}"
        )
