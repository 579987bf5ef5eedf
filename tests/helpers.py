"""Helpers for the tests: small tables built in the test, and comparison with DuckDB."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb

from townsquare.entities import Entity
from townsquare.sources.files import write_parquet

UTC = dt.timezone.utc


def ts(text):
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS[.fff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def frame(spark, entity: Entity, rows, archive=False):
    schema = entity.archive_schema if archive else entity.stored
    return spark.createDataFrame(rows, schema)


def write_table(spark, folder, name, df):
    write_parquet(df, f"{folder}/{name}", mode="errorifexists")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return round(v.timestamp(), 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def collect(df):
    return rows(tuple(r) for r in df.collect())


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql):
    return rows(con.execute(sql).fetchall())
