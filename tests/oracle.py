"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sample_registry", "registry_changes", "sample_id_lines", "compound_structures",
          "id_lookup", "fragment_lines", "fragment_store"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("m", tuple(sorted((canon(k), canon(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(canon(x) for x in v))
    return ("s", str(v))


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(canon(x) for x in r))
    return sorted(out)


def duck_rows(con, sql):
    return sorted(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str):
    con = duck(tables_dir)
    expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert len(got) == len(expected), f"rows: spark {len(got)} vs sql {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i}: spark {a} vs sql {b}"
