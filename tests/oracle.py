"""Run a job's DuckDB SQL over the same tables and compare the results.

Rows are compared as multisets after normalising values: instants to naive
UTC, decimals exactly, doubles to a relative tolerance, lists and structs
recursively.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, dict):
        if set(value) == {"key", "value"}:
            return ("kv", _norm(value["key"]), _norm(value["value"]))
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("v", value)


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    columns, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], \
        (spark_df.columns, columns)
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
