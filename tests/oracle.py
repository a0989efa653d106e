"""Compare Spark results with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.000001"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The DataFrame and the SQL give the same multiset of rows (or list, if ordered)."""
    got = [tuple(normalise(v) for v in r) for r in df.collect()]
    want = [tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()]
    assert list(df.columns) == [d[0] for d in con.execute(sql).description]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
