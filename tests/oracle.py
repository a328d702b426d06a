"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duck_rows(root: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return 0.0 if v == 0 else v
        scale = digits - int(math.floor(math.log10(abs(v)))) - 1
        r = round(v, scale)
        return 0.0 if r == 0 else r
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 7) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str, tables: list[str], digits: int = 7) -> None:
    cols, expected = duck_rows(root, sql, tables)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalise(got, digits), normalise(expected, digits)
    for x, y in zip(a, b):
        assert x == y, (x, y)
