"""Compare a Spark DataFrame with DuckDB's answer to a SQL text over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("registrations", "ledger", "commands", "bids", "teams", "budgets", "past_ledger", "past_log")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def same_rows(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    dcols, drows = duck_rows(data_dir, sql)
    scols = spark_df.columns
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: spark={scols} duckdb={dcols}"
    srows = [tuple(r) for r in spark_df.collect()]
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return True, f"{len(srows)} rows"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (
        f"spark={len(srows)} duckdb={len(drows)}; only in spark: {only_s}; only in duckdb: {only_d}"
    )
