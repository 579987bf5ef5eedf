"""Parquet writing with the settings every table of the store uses."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Timestamps are written as INT64 microseconds so readers can use file statistics on them.
WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]):
    """Apply runtime SQL settings for the duration of a write, then restore the caller's values."""
    previous = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


_write_lock = threading.Lock()
_writers = 0
_saved: dict[str, str | None] = {}


@contextmanager
def write_settings(spark: SparkSession):
    """``WRITE_CONF`` while at least one write is running, also across concurrent threads."""
    global _writers, _saved
    with _write_lock:
        if _writers == 0:
            _saved = {k: spark.conf.get(k, None) for k in WRITE_CONF}
            for k, v in WRITE_CONF.items():
                spark.conf.set(k, v)
        _writers += 1
    try:
        yield
    finally:
        with _write_lock:
            _writers -= 1
            if _writers == 0:
                for k, v in _saved.items():
                    if v is None:
                        spark.conf.unset(k)
                    else:
                        spark.conf.set(k, v)


def write_parquet(
    df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with write_settings(df.sparkSession):
        writer.parquet(path)
