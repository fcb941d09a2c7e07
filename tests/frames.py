"""Order-insensitive comparison of Spark and DuckDB results, keeping null apart from NaN."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

import duckdb

TABLES = ("taxi_trips", "taxi_zones", "api_requests", "stage_metrics")


@dataclass
class Result:
    columns: list[str]
    rows: list[tuple]


def duck(folder: str, sql: str) -> Result:
    """Run ``sql`` over the folder's tables, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def spark_rows(df) -> Result:
    return Result(list(df.columns), [tuple(r) for r in df.collect()])


def _cell(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "as_integer_ratio"):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day).isoformat())
    return ("str", str(v))


def _sort_key(row):
    return [("num", f"{c[1]:.6g}") if c[0] == "num" else tuple(str(x) for x in c) for c in row]


def canonical(result: Result) -> list[list[tuple]]:
    return sorted(([_cell(v) for v in r] for r in result.rows), key=_sort_key)


def assert_same_rows(actual: Result, expected: Result, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; numbers equal within ``rel``."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    a, b = canonical(actual), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (ca, cb) in enumerate(zip(ra, rb)):
            if ca[0] == "num" and cb[0] == "num":
                assert math.isclose(ca[1], cb[1], rel_tol=rel, abs_tol=1e-9), (i, actual.columns[j], ra, rb)
            else:
                assert ca == cb, (i, actual.columns[j], ra, rb)
