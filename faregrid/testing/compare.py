"""Compare two result tables as multisets of rows, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb
import pandas as pd


TABLES = ("yellow_trips", "green_trips", "zone_lookup", "landed_trips")


def duckdb_tables(source_dir: str, tables: Sequence[str] = TABLES):
    """A DuckDB connection with one view per Parquet table of ``source_dir``."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, tuple):
            out.append((2, tuple(float(f"{x:.6g}") if isinstance(x, float) else str(x) for x in v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel, abs_):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records: Sequence[Sequence]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def compare_rows(
    got: Sequence[tuple], want: Sequence[tuple], ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-6
) -> str | None:
    """None when the row lists match, else a short description of the first difference."""
    got, want = rows_of(got), rows_of(want)
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            return f"row {i}: {g} != {w}"
    return None
