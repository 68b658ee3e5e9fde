"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

VIEW_TABLES = (
    "ccda_files", "ccda_metadata", "site_partners", "code_xwalk", "valueset_xwalk",
    "visit_xwalk", "concept", "eav_store", "file_ledger",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in VIEW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return names, Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def assert_same(df, con, sql, columns=None):
    names, expected = duck_rows(con, sql, columns)
    if columns is None:
        assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df, columns)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
