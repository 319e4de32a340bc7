"""Multiset comparison of query results, tolerant to float rounding."""

import datetime
import decimal
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "trafficlake", "plans", "sql")
TABLES = ("readings", "traffic_messages", "raw_batches", "consumer_offsets")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows_of(rows):
    """Rows normalized and sorted; floats sort by six significant digits."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: repr(_coarse(r)))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> bool:
    return len(got) == len(expected) and all(same_value(a, b) for a, b in zip(got, expected))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def assert_same(spark_df, folder: str, name: str, sql: str = None):
    cols, expected = duckdb_rows(folder, sql or sql_text(name))
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df.collect())
    exp = rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert same_value(a, b), (a, b)
