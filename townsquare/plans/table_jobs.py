"""Scans, projections and exports of single tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townsquare.entities import LIKE, LOCATION, MESSAGE, POST, USER, Entity, entity as entity_named
from townsquare.functions.time import utc_date
from townsquare.operators.project import to_response
from townsquare.sources import avro, fs, tables
from townsquare.sources.files import write_parquet


def live_scan(
    spark: SparkSession,
    root: str,
    entity: str = "post",
    columns: Sequence[str] | None = ("id", "creation_time", "text"),
    equals: Mapping[str, object] | None = None,
) -> DataFrame:
    """A live table with an optional column list and ANDed equality filters.

    A filter value never equals a null; with no filters every row is returned, with no column list
    all stored columns. The default filter lists the posts of the data's busiest author.
    """
    e = entity_named(entity)
    if equals is None:
        equals = {"author": "promo.desk@example.net"}
    df = tables.read_live(spark, root, e)
    for column, value in equals.items():
        df = df.where(F.col(column) == F.lit(value))
    return df.select(*(columns or e.stored_columns))


def archive_scan(spark: SparkSession, root: str, entity: str = "message") -> DataFrame:
    """A whole archive table with ``event_date``; a table that does not exist yet reads as empty."""
    return tables.read_archive(spark, root, entity_named(entity))


def project(spark: SparkSession, root: str, entity: Entity, tier: str) -> DataFrame:
    rows = tables.read_live(spark, root, entity) if tier == tables.LIVE else tables.read_archive(spark, root, entity)
    return to_response(rows, entity)


def project_users(spark: SparkSession, root: str) -> DataFrame:
    """Every live user in the user response shape."""
    return project(spark, root, USER, tables.LIVE)


def project_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every archived post in the post response shape."""
    return project(spark, root, POST, tables.ARCHIVE)


def project_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every archived message in the message response shape."""
    return project(spark, root, MESSAGE, tables.ARCHIVE)


def project_likes(spark: SparkSession, root: str) -> DataFrame:
    """Every archived like in the like response shape (``postId`` is the liked post)."""
    return project(spark, root, LIKE, tables.ARCHIVE)


def project_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every archived location in the location response shape."""
    return project(spark, root, LOCATION, tables.ARCHIVE)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write rows as JSON lines (UTF-8; a null value is left out of its line and reads back as null)."""
    rows.write.mode("errorifexists").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the archived posts in response shape as JSON lines and return the files read back."""
    out = out or fs.run_folder(spark, "json-export")
    shaped = to_response(tables.read_archive(spark, root, POST), POST)
    write_json_lines(shaped, out)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in shaped.columns])
    return read_json_lines(spark, out, schema)


def snapshot(live: DataFrame, entity: Entity, archive_path: str) -> None:
    """Write every live row to an archive folder, partitioned by the UTC date of its creation time."""
    dated = live.select(*entity.stored_columns).withColumn("event_date", utc_date(F.col("creation_time")))
    write_parquet(dated.hint("rebalance", "event_date"), archive_path, mode="errorifexists", partition_by=("event_date",))


def archive_snapshot(spark: SparkSession, root: str, entity: str = "location", out: str | None = None) -> DataFrame:
    """Snapshot a live table into an empty archive folder and return the archive read back."""
    e = entity_named(entity)
    out = out or fs.run_folder(spark, "archive-snapshot")
    snapshot(tables.read_live(spark, root, e), e, out)
    return spark.read.schema(e.archive_schema).parquet(out)


# Reference SQL (DuckDB dialect) for the default parameters of the jobs above.

_RENDERED = "strftime(creation_time AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y')"

LIVE_SCAN_SQL = "SELECT id, creation_time, text FROM live_posts WHERE author = 'promo.desk@example.net'"

ARCHIVE_SCAN_SQL = "SELECT id, creation_time, author, receiver, text, event_date FROM archive_messages"

PROJECT_USERS_SQL = f"SELECT email, {_RENDERED} AS creation_time, firstname AS firstName, lastname AS lastName, nickname, verified FROM live_users"

PROJECT_POSTS_SQL = f"SELECT id, author, {_RENDERED} AS creation_time, text FROM archive_posts"

PROJECT_MESSAGES_SQL = f"SELECT id, author, {_RENDERED} AS creation_time, receiver, text FROM archive_messages"

PROJECT_LIKES_SQL = f"SELECT id, author, {_RENDERED} AS creation_time, post_id AS postId FROM archive_likes"

PROJECT_LOCATIONS_SQL = f"SELECT id, author, city, country, {_RENDERED} AS creation_time FROM archive_locations"

JSON_EXPORT_SQL = PROJECT_POSTS_SQL

ARCHIVE_SNAPSHOT_SQL = (
    "SELECT id, creation_time, author, city, country, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS event_date "
    "FROM live_locations"
)


def avro_event_export(spark: SparkSession, root: str, entity: str = "like", out: str | None = None) -> DataFrame:
    """Write a live table as Avro wire records and return the files read back.

    Rows with a null value cannot be wire records; they are left out and their number is logged.
    """
    e = entity_named(entity)
    out = out or fs.run_folder(spark, f"avro-{e.plural}")
    avro.export_stored(tables.read_live(spark, root, e), e, out)
    return avro.read_wire(spark, out, e)

AVRO_EVENT_EXPORT_SQL = (
    "SELECT id, author, epoch_ms(creation_time) AS creationTime, post_id AS postId FROM live_likes "
    "WHERE id IS NOT NULL AND author IS NOT NULL AND creation_time IS NOT NULL AND post_id IS NOT NULL"
)
