"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the odd
tables comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "decisions", "tracked_events", "export_listing", "load_ledger", "reported_counts",
    "export_lines", "http_requests", "html_responses", "ua_rules",
    "request_visitors", "rule_candidates",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("botsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime as dt
    import numpy as np
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    columns = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
