"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payments", "payment_feed_lines", "score_requests", "probe_vectors", "market_monthly", "annual_fraud"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, *, ordered: bool = False, rel: float = 1e-9,
                 abs_tol: float = 1e-6) -> list[str]:
    """Compare two result frames by column name; returns a list of differences (empty when equal)."""
    problems = []
    cols = list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    g = got[cols].copy()
    w = want[cols].copy()
    if len(g) != len(w):
        return [f"row count {len(g)} != {len(w)}"]
    rows_g = [tuple(_norm(v) for v in r) for r in g.itertuples(index=False)]
    rows_w = [tuple(_norm(v) for v in r) for r in w.itertuples(index=False)]
    if not ordered:
        def key(r):
            return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)
        rows_g.sort(key=key)
        rows_w.sort(key=key)
    for i, (a, b) in enumerate(zip(rows_g, rows_w)):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                if not (x is None and y is None):
                    problems.append(f"row {i} {c}: {x!r} != {y!r}")
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"row {i} {c}: {x!r} != {y!r}")
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                if str(x)[:19] != str(y)[:19]:
                    problems.append(f"row {i} {c}: {x!r} != {y!r}")
            elif x != y:
                problems.append(f"row {i} {c}: {x!r} != {y!r}")
            if len(problems) > 10:
                return problems
    return problems
