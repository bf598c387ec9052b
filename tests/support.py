"""Helpers shared by the tests: DuckDB views over a table folder and
multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

# Empty stand-ins for tables a folder may lack, with their declared types.
EMPTY_TABLES = {
    "seed_dim_department": "SELECT NULL::VARCHAR AS surrogate_key, NULL::VARCHAR AS department, "
                           "NULL::INTEGER AS hospital_id WHERE false",
}


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1; it has no default."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    present = set()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        present.add(name)
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    for name, sql in EMPTY_TABLES.items():
        if name not in present:
            con.execute(f"CREATE VIEW \"{name}\" AS {sql}")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return (f"spark {sum(spark_rows.values())} rows, sql {sum(sql_rows.values())} rows; "
            f"only in spark: {extra}; only in sql: {missing}")


def assert_same(df, con, sql: str) -> None:
    a, b = rows_of_spark(df), rows_of_sql(con, sql)
    assert a == b, diff(a, b)
