"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("cancel_policy", "room_listing", "bookable_resource", "service_offer", "guest", "reservation",
          "reservation_room", "reservation_slot", "booking_request", "partner_webhook", "outbox_event",
          "login_attempt", "staff_user", "staff_session", "service_log", "catalog_edit")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def rows_of_sql(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def rows_of_df(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_rows, sql_rows):
    a = sorted(spark_rows, key=key)
    b = sorted(sql_rows, key=key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
