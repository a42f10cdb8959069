"""Row comparison helpers for Spark results against DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "service_contracts", "contract_feed", "meter_readings", "iot_errors", "reading_feed",
    "search_terms", "meter_assignments", "district_boundaries", "area_sheet", "category_sheet",
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if hasattr(v, "asDict"):
        # A struct Row is also a tuple; compare it by field name and value.
        return norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple((k, norm(x)) for k, x in v.items()))
    return ("v", v)


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return [tuple(norm(x) for x in r) for r in rel.fetchall()]


def same_bag(a, b):
    return sorted(a, key=repr) == sorted(b, key=repr)
