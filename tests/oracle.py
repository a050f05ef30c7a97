"""Compare a Spark DataFrame with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "answer_requests", "shakyo_requests", "answer_log", "shakyo_log", "fact_answer", "fact_shakyo",
    "dim_topic", "topic_release", "topic_versions", "dim_date", "question_bank",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    """One comparable Python value per cell, whichever engine produced it."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) == 1):
        return tuple(_canon(x) for x in list(v))
    if isinstance(v, pd.Timestamp) or isinstance(v, dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts.hour == ts.minute == ts.second == ts.microsecond == 0 and isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            return ts.date()
        return ts
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return bool(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_canon(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    return (1, str(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result as a multiset of rows."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    problems = []
    if list(left.columns) != list(right.columns):
        return [f"columns differ: {list(left.columns)} vs {list(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    lrows = sorted(_rows(left), key=lambda r: [_key(v) for v in r])
    rrows = sorted(_rows(right), key=lambda r: [_key(v) for v in r])
    for a, b in zip(lrows, rrows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {a}\n  sql   {b}")
            if len(problems) > 5:
                break
    return problems
