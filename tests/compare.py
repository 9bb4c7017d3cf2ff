"""Comparing Spark results with DuckDB results as multisets of rows.

Doubles are compared after rounding to 6 places (and adding 0.0, so -0.0 and
0.0 agree); arrays and structs are compared element by element.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame, Row


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ka, kb = sorted(a, key=repr), sorted(b, key=repr)
    if ka == kb:
        return True, ""
    sa, sb = set(map(repr, ka)), set(map(repr, kb))
    only_a = [r for r in ka if repr(r) not in sb][:5]
    only_b = [r for r in kb if repr(r) not in sa][:5]
    return False, (f"{len(ka)} vs {len(kb)} rows; only in spark: {only_a}; only in sql: {only_b}")
