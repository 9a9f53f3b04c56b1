"""Compare a Spark result with a DuckDB query stating the expected result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


JAVA_LINE_BREAKS = ("\n", "\r", "\u0085", "\u2028", "\u2029")


def _utf8_repair(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _java_digit_line(s):
    """``^[0-9].*$`` as Java matches it: a leading ASCII digit, then no line
    break except one final break (CR LF counting as one)."""
    if not s or not ("0" <= s[0] <= "9"):
        return False
    for end in ("\r\n",) + JAVA_LINE_BREAKS:
        if s.endswith(end):
            s = s[: -len(end)]
            break
    return not any(b in s for b in JAVA_LINE_BREAKS)


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # Python helpers for checks that plain SQL cannot state: UTF-8 decoding
    # with replacement, and Java's reading of a line-anchored pattern.
    con.create_function("utf8_repair", _utf8_repair, ["BLOB"], "VARCHAR")
    con.create_function("utf8_java_digit_line", _java_digit_line, ["VARCHAR"], "BOOLEAN")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    got, want = spark_rows(spark_df), duck_rows(con, sql)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"spark rows {sum(got.values())}, expected rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly expected: {missing}")
