"""Shared by the tests: a local Spark session, the test-table folders, and a
DuckDB connection over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from shelfline.schemas import TABLES
from shelfline.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shelfline-ckpt-", dir="/tmp")
    session = local_session("shelfline-tests", cores=8, checkpoint=ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def build(spark, name: str, rows: list[dict]):
    """A table with the declared schema from a few rows; columns left out are null."""
    names = TABLES[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TABLES[name])


def norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str):
    cols, want = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
