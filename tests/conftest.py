"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB check."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="studyflow-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("studyflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


TABLE_NAMES = ["listing_snapshots", "blobs", "orgs", "studies", "study_versions", "version_files",
               "validation_runs", "import_runs", "roster", "portal_users", "authorities", "cancer_study", "loader_outcomes",
               "fetched_blobs", "study_access"]


def duckdb_frame(root: str, sql: str):
    """Run ``sql`` in DuckDB over the Parquet tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        if isinstance(v, bool):
            return int(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(pdf, columns):
    import pandas as pd

    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                         and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, expected_pdf):
    """Order-insensitive equality of a Spark result and a pandas frame, columns by name."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected_pdf.columns), (columns, list(expected_pdf.columns))
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected_pdf, columns)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
