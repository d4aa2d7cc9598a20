"""Compare a Spark query with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

import quadmill

SQL_DIR = Path(quadmill.__file__).parent / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(table_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.quantize(Decimal("0.0001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(df, con, sql: str, show: int = 5) -> str:
    """'' when both sides hold the same rows (as multisets) under the same column names."""
    cols, want = duck_rows(con, sql)
    if cols != df.columns:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(want)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:show]
    only_sql = list((b - a).elements())[:show]
    return (
        f"{len(got)} spark rows vs {len(want)} sql rows\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )
