"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.ndarray):
        return _norm(list(v))
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x) for k, x in sorted(v.items())}, sort_keys=True, default=str)
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return _norm(dict(v))
        return json.dumps([_norm(x) for x in v], default=str)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def diff(a: pd.DataFrame, b: pd.DataFrame, limit: int = 3) -> str:
    ra, rb = rows(a), rows(b)
    only_a = list((ra - rb).elements())[:limit]
    only_b = list((rb - ra).elements())[:limit]
    return f"only spark ({sum((ra - rb).values())}): {only_a}\nonly sql ({sum((rb - ra).values())}): {only_b}"
