"""Compare a Spark result with rows computed by an independent DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb

TABLES = ("stat_feed", "feed_extracts", "series_catalog")


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files("paneltide.plans").joinpath(f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(
    spark_cols: list[str],
    spark_rows: list,
    duck_cols: list[str],
    duck_rows: list[tuple],
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
    rounded: dict[str, int] | None = None,
) -> list[str]:
    """Differences between two row multisets (empty when they match).

    ``rounded`` names columns rounded to some digits: there a difference of
    one unit in the last digit is accepted, since a value within a hair of a
    tie may round either way.
    """
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    rounded = rounded or {}
    for ra, rb in zip(a, b, strict=True):
        for col, va, vb in zip(spark_cols, ra, rb, strict=True):
            tol = abs_tol
            if col in rounded:
                tol = 10 ** -rounded[col] * 1.000001
            if not _close(va, vb, rel, tol):
                problems.append(f"{col}: {va!r} vs {vb!r} in {ra}")
                if len(problems) > 10:
                    return problems
    return problems
