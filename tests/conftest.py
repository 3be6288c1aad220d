"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

PROJECT_TABLES = ("tracked", "payloads", "bars", "messages")


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="candela-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("candela-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with one view per project table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def same_value(a, b, rel=1e-9, absolute=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def assert_rows_match(actual, expected, ordered=False, rel=1e-9, absolute=1e-9):
    """Compare two lists of row tuples, in order or as multisets, doubles within tolerance."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert same_value(x, y, rel, absolute), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, folder: str, sql: str, ordered=False, **tol):
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_rows_match([tuple(r) for r in df.collect()], expected, ordered=ordered, **tol)
