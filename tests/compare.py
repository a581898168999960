"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["funds", "fund_prices", "employees", "investments", "trade_updates", "pay_gap_returns"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_equal(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets, floats within tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif hasattr(u, "isoformat") and hasattr(v, "isoformat"):
                if str(u)[:10] != str(v)[:10] or (len(str(u)) > 10 and str(u) != str(v)):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
