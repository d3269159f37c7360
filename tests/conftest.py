"""Shared fixtures: one local Spark session, DuckDB views over the test tables, and
a comparison of Spark results with reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from footfall.session import build_session

PROJECT_TABLES = ["shoppers", "profile_export_lines", "sighting_log", "segment_centres",
                  "spend_bands", "purchases", "offer_redemptions", "sensor_locations"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="footfall-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="footfall-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            pdf[c] = s.dt.tz_localize("UTC") if s.dt.tz is None else s.dt.tz_convert("UTC")
    return list(pdf.columns), normalise(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    pdf = rel.df()
    for c, t in zip(pdf.columns, types):
        if t == "DATE":
            pdf[c] = pdf[c].map(lambda x: None if x is None or x is pd.NaT else x.date()
                                if hasattr(x, "date") else x)
    return list(pdf.columns), normalise(pdf)


def assert_same(df, con, sql: str):
    cols_a, rows_a = spark_rows(df)
    cols_b, rows_b = duck_rows(con, sql)
    assert cols_a == cols_b, (cols_a, cols_b)
    assert len(rows_a) == len(rows_b), (len(rows_a), len(rows_b))
    for a, b in zip(rows_a, rows_b):
        assert a == b, (a, b)
