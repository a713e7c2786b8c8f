"""Compare a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from helixbatch.plans.tables import TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def normalise(rows, cols=None):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str, drop: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(root, sql)
    keep = [c for c in spark_df.columns if c not in drop]
    got = [tuple(r) for r in spark_df.select(*keep).collect()]
    idx = [cols.index(c) for c in keep]
    exp = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalise(got), normalise(exp)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
