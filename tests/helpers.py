"""Small builders for test tables: every raw table with all declared columns, mostly NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carespark.sources import schemas as S


def rows_of(spark, table: str, rows: list[dict]):
    cols = S.columns(table)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], S.TABLES[table])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def uid(n: int) -> str:
    """A made-up UUID for tests."""
    return f"{n:08x}-0000-4000-a000-{n:012x}"


def norm(v):
    """A comparable form of a result value (numbers to 9 significant digits, times in UTC)."""
    import math

    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(map(norm, v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("n", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in S.LOAD_ORDER:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    from collections import Counter

    a = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    rel = con.sql(sql)
    b = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns {spark_df.columns} vs {rel.columns}"
    if a != b:
        return False, f"only spark: {list((a - b).items())[:2]} only sql: {list((b - a).items())[:2]}"
    return True, ""
