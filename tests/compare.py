"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, check_names=True):
    if check_names:
        names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert df.columns == names, f"columns differ: spark {df.columns} vs sql {names}"
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {only_got}\nonly in sql: {only_want}"
        )
