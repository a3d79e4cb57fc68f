"""Order-insensitive comparison of query results with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["hits", "particles", "event_files", "requests", "request_log", "device_samples",
          "track_lines", "module_map", "model_params"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits: int) -> collections.Counter:
    return collections.Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int) -> collections.Counter:
    return collections.Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _skeleton(row):
    """The row with every float blanked: rows that may match within a tolerance share it."""
    if isinstance(row, float):
        return 0.0
    if isinstance(row, tuple):
        return tuple(_skeleton(v) for v in row)
    return row


def diff(spark_df, con, sql: str, digits: int = 7, rel: float = 1e-6) -> tuple[int, int, list, list]:
    """(rows from Spark, rows from SQL, rows only in Spark, rows only in SQL).

    Rows are compared as multisets with floats rounded to ``digits``
    significant digits; rows left over on both sides are then paired when
    their floats agree within ``rel``, so that a value rounding to either
    side of a digit boundary is not reported.
    """
    a, b = rows_of_spark(spark_df, digits), rows_of_sql(con, sql, digits)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    pool = collections.defaultdict(list)
    for r in only_b:
        pool[_skeleton(r)].append(r)
    left = []
    for r in only_a:
        cands = pool.get(_skeleton(r), [])
        hit = next((i for i, c in enumerate(cands) if _close(r, c, rel)), None)
        if hit is None:
            left.append(r)
        else:
            cands.pop(hit)
    right = [r for rs in pool.values() for r in rs]
    return sum(a.values()), sum(b.values()), left, right
