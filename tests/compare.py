"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("payments_raw", "providers_raw", "crm_providers_raw", "order_types_raw", "ingestion_log",
              "crm_activities", "call_logs", "churn_scores")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        return ("n", None if math.isnan(f) else f)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _key(row) -> str:
    """Sort key with numbers coarsened, so float noise cannot reorder rows."""
    return repr(tuple((t, round(x, 6)) if t == "n" and x is not None else (t, x) for t, x in row))


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(a, b) -> bool:
    if a[0] == b[0] == "n" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, cols: list[str], rows: list[tuple]) -> None:
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalised([tuple(r) for r in spark_df.collect()])
    want = normalised(rows)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(map(_same, g, w))]
    assert not diff, diff[:3]
