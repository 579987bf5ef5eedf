"""Reading the live and archive tiers.

A tables folder holds one table per tier and entity, named ``live_<plural>`` and
``archive_<plural>`` (for example ``archive_posts``), each either a Parquet file or a folder of
Parquet files (the archive partitioned by ``event_date``). Files that a rewrite replaced are passed over.

Every read uses the entity's fixed schema: nothing is inferred, and an unknown column is an error.
A table that does not exist yet reads as empty, so searches and lookups work before the first rollover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from townsquare.entities import INBOUND_SCHEMA, REQUEST_SCHEMA, Entity
from townsquare.sources import fs, versions

LIVE = "live"
ARCHIVE = "archive"


def table_location(root: str, tier: str, entity: Entity) -> str:
    return f"{root.rstrip('/')}/{tier}_{entity.plural}"


def resolve(spark: SparkSession, location: str) -> str | None:
    """The path to read for a table location, or None when the table does not exist."""
    return next((path for path in (location, location + ".parquet") if fs.exists(spark, path)), None)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a table with a fixed schema; a missing table reads as zero rows with that schema."""
    path = resolve(spark, location)
    if path is None:
        return empty(spark, schema)
    version = versions.current(spark, path)
    rows = spark.read.schema(schema).parquet(path)
    return version.visible(rows) if version else rows


def read_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Read exactly these data files (a pinned snapshot of a table)."""
    if not files:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(*files)


def read_live(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return read_parquet(spark, table_location(root, LIVE, entity), entity.stored)


def read_archive(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return read_parquet(spark, table_location(root, ARCHIVE, entity), entity.archive_schema)


def read_inbound(spark: SparkSession, root: str) -> DataFrame:
    """The inbound event table: one row per record received on any topic."""
    return read_parquet(spark, f"{root.rstrip('/')}/inbound_events", INBOUND_SCHEMA)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The HTTP request log: one row per request."""
    return read_parquet(spark, f"{root.rstrip('/')}/api_requests", REQUEST_SCHEMA)
