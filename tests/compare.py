"""Compare a Spark job's rows with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("readings", "daily_yield", "devices", "report_requests", "payload_lines", "login_attempts")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows as tuples; instants (TimestampType, collected as naive local times) are
    made time-zone aware so they compare as instants."""
    from pyspark.sql.types import TimestampType

    instant = [isinstance(f.dataType, TimestampType) for f in df.schema.fields]
    out = []
    for r in df.collect():
        out.append(tuple(v.astimezone() if flag and isinstance(v, dt.datetime) and v.tzinfo is None else v
                         for v, flag in zip(r, instant)))
    return df.columns, out


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the two results agree."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:limit]
        only_d = [r for r in b if r not in sa][:limit]
        problems.append(f"rows differ: spark {len(a)} sql {len(b)}; only spark {only_s}; only sql {only_d}")
    return problems
