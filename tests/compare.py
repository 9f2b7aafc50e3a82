"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

TABLES = ("establishments", "debt_records", "list_lines", "revenue_reports", "registry_updates",
          "activity_rules", "activity_labels", "sectors")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):  # a struct, which is also a tuple
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def rows_of_sql(con, sql: str, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return (f"spark={len(a)} sql={len(b)}; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
            f"only sql: {sorted(sb - sa, key=repr)[:limit]}")
