"""Shared helpers of the test suite: DuckDB views over a table folder and frame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["sugar_sales", "import_lines", "ledger_edits", "app_users", "forecast_requests", "request_payloads",
          "demand_predictions", "stock_recommendations", "user_notifications", "saved_reports", "receipt_scans",
          "sale_entries", "notice_drafts"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+030.6f}")
                 for v in row)


def same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, key=None) -> list[str]:
    """Differences between a Spark result and a DuckDB result, as messages (empty when equal)."""
    cols = spark_df.columns
    left = rows_of(spark_df.toPandas(), cols)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    right = rows_of(duck_df, cols)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    left.sort(key=lambda r: _key([r[i] for i in idx]))
    right.sort(key=lambda r: _key([r[i] for i in idx]))
    for lrow, rrow in zip(left, right):
        for c, a, b in zip(cols, lrow, rrow):
            if not same(a, b):
                problems.append(f"{c}: {a!r} != {b!r} in {lrow[:4]}")
                break
        if len(problems) > 10:
            break
    return problems
