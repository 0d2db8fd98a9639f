"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return [dict(zip(names, row)) for row in rel.fetchall()], names


def assert_same_rows(spark_df, con, sql, columns=None, ignore=()):
    """Assert the Spark frame and the SQL result hold the same multiset of rows."""
    left = spark_rows(spark_df)
    right, names = duck_rows(con, sql)
    cols = [c for c in (columns or spark_df.columns) if c not in ignore]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    a, b = normalise(left, cols), normalise(right, cols)
    if a != b:
        only_left = list((a - b).elements())[:5]
        only_right = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}\n"
            f"columns {cols}\nonly in spark: {only_left}\nonly in sql: {only_right}")
