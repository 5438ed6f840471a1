"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["facts_pql", "facts_activity", "facts_subscription_monthly", "facts_quotas", "manual_public_email_domains",
          "companies", "contacts", "accounts", "account_links", "responses"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v, "f").rstrip("0")
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, (bool, int)):
        return repr(v) if isinstance(v, bool) else str(v)
    return str(v)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def diff(spark_rows, duck_rows, limit: int = 3) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {list(sa - sb)[:limit]}; "
            f"only duckdb: {list(sb - sa)[:limit]}")
