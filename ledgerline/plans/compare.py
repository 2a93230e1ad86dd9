"""Compare a job's rows with a reference SQL statement run by DuckDB over
the same Parquet tables, as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ["transacoes", "engajamento", "fato_vendas", "ceps_cache", "ceps_api", "feriados_cache", "feriados_api"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        # Spark gives instants in the machine's own time zone.
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def frame_rows(df: DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*columns).collect())


def differences(df: DataFrame, data_dir: str, sql: str, show: int = 5) -> list[str]:
    """Describe the rows only one side holds (empty when equal)."""
    cols, expected = sql_rows(data_dir, sql)
    got = frame_rows(df, cols)
    out = []
    missing = expected - got
    extra = got - expected
    if missing or extra:
        out.append(f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; columns {cols}")
        out += [f"missing {r}" for r in list(missing)[:show]]
        out += [f"unexpected {r}" for r in list(extra)[:show]]
    return out
