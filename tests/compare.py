"""Row comparison for tests: multisets of rows with tolerant floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["comments", "wide_comments", "stop_words", "tweet_lines", "message_log", "model_totals", "model_index"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(got: list, want: list, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    g = sorted((tuple(norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row counts differ: got {len(g)}, want {len(w)}")
        gs, ws = set(map(repr, g)), set(map(repr, w))
        problems += [f"extra {x}" for x in list(gs - ws)[:limit]]
        problems += [f"missing {x}" for x in list(ws - gs)[:limit]]
        return problems
    for a, b in zip(g, w):
        if not _close(a, b):
            problems.append(f"got {a} want {b}")
            if len(problems) >= limit:
                break
    return problems
