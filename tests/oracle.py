"""Compare a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["taxi_zones", "green_trips", "yellow_trips", "fhv_trips", "trip_csv_lines",
          "trip_messages", "reissued_csv_lines", "fhv_csv_lines", "trip_change_messages"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, columns=None) -> None:
    """Spark rows equal the DuckDB rows as multisets (doubles within 1e-9)."""
    names, expected = duck_rows(sql, root)
    got_names = spark_df.columns
    cols = columns or got_names
    assert [c.lower() for c in names] == [c.lower() for c in got_names] or columns, (names, got_names)
    idx_g = [got_names.index(c) for c in cols]
    idx_e = [[n.lower() for n in names].index(c.lower()) for c in cols]
    got = sorted((tuple(_norm(r[i]) for i in idx_g) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(r[i]) for i in idx_e) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
