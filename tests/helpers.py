"""Comparison helpers for tests."""

from __future__ import annotations

import glob
import math
import os

import duckdb

from flightlake.schemas import RAW_SCHEMA


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def flag_rows(spark, pairs):
    """Raw flight rows of (flight_date, cancelled), every other field NULL."""
    names = RAW_SCHEMA.fieldNames()
    rows = []
    for date, flag in pairs:
        r = [None] * len(names)
        r[names.index("flight_date")], r[names.index("cancelled")] = date, flag
        rows.append(tuple(r))
    return spark.createDataFrame(rows, RAW_SCHEMA)
