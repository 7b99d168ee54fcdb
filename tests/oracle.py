"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        table, kind = os.path.splitext(name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_pandas(pdf: pd.DataFrame, columns, date_cols=()) -> Counter:
    pdf = pdf[list(columns)].copy()
    for c in date_cols:
        pdf[c] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in pdf[c]]
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(None if (x is pd.NaT) else x) for x in rec)] += 1
    return out


def assert_same(df, data_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    dates = [f.name for f in df.schema.fields if f.dataType.typeName() == "date"]
    want = rows_of_pandas(duck(data_dir, sql), df.columns, dates)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
