"""A writable two-tier store: live tables that ingest appends to, and a date-partitioned archive.

Layout under one root folder (the same names the readers in ``tables`` understand)::

    live_<plural>/part-*.parquet             live table
    archive_<plural>/event_date=YYYY-MM-DD/  archive

Appends write new files. Everything that changes or removes stored rows puts other files in the place of the old
ones in one step (see ``versions``), so readers and appends can go on meanwhile.

A store may sit on top of a read-only **base** folder of tables (for example a snapshot handed over by another
system). The base tables are part of the store's tables. Nothing is ever written to the base: when a row in a base
file changes, the store holds the new files and notes that the base file is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.entities import Entity
from townsquare.functions.time import utc_date
from townsquare.sources import fs, tables, versions
from townsquare.sources.channels import Channels
from townsquare.sources.files import write_parquet


class TierStore:
    """Live and archive tables of all entities under one root folder, over an optional base."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, channels: Channels | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Topics that the store's jobs publish to and follow; a folder of the store unless the caller chooses others.
        self.channels = channels or Channels("parquet", {"path": f"{self.root}/topics"})
        self.base = base.rstrip("/") if base else None

    # -- locations -------------------------------------------------------------------------
    def live_location(self, entity: Entity) -> str:
        return tables.table_location(self.root, tables.LIVE, entity)

    def archive_location(self, entity: Entity) -> str:
        return tables.table_location(self.root, tables.ARCHIVE, entity)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _location(self, tier: str, entity: Entity) -> str:
        return tables.table_location(self.root, tier, entity)

    def _version(self, tier: str, entity: Entity) -> versions.Version | None:
        return versions.current(self.spark, self._location(tier, entity))

    # -- reads -----------------------------------------------------------------------------
    def live_files(self, entity: Entity) -> list[str]:
        """Data files of the live table now: a snapshot that later appends do not change."""
        files = fs.data_files(self.spark, self.live_location(entity))
        base = tables.resolve(self.spark, tables.table_location(self.base, tables.LIVE, entity)) if self.base else None
        if base is not None:
            files = (fs.data_files(self.spark, base) if fs.is_dir(self.spark, base) else [base]) + files
        version = self._version(tables.LIVE, entity)
        return files if version is None else [f for f in files if version.holds(fs.uri(self.spark, f))]

    def read_live(self, entity: Entity, files: list[str] | None = None) -> DataFrame:
        """The live table, or exactly the given snapshot of its files."""
        return tables.read_files(self.spark, self.live_files(entity) if files is None else files, entity.stored)

    def read_archive(self, entity: Entity) -> DataFrame:
        own = tables.read_parquet(self.spark, self.archive_location(entity), entity.archive_schema)
        if self.base is None:
            return own
        # By folder, not by file: the day is in the folders' names, and days can be skipped.
        base, version = tables.read_archive(self.spark, self.base, entity), self._version(tables.ARCHIVE, entity)
        return (version.visible(base) if version and version.replaced else base).unionByName(own)

    def read(self, tier: str, entity: Entity) -> DataFrame:
        return self.read_live(entity) if tier == tables.LIVE else self.read_archive(entity)

    def read_with_files(self, tier: str, entity: Entity) -> DataFrame:
        """A table's rows with the ``file_path`` and ``file_size`` of the file each one lies in."""
        schema = entity.stored if tier == tables.LIVE else entity.archive_schema
        version = self._version(tier, entity)
        parts = []
        for root in filter(None, (self.base, self.root)):
            path = tables.resolve(self.spark, tables.table_location(root, tier, entity))
            if path is not None:
                rows = self.spark.read.schema(schema).parquet(path)
                parts.append(version.visible(rows) if version else rows)
        if not parts:
            return tables.empty(self.spark, schema).selectExpr("*", "'' AS file_path", "0L AS file_size")
        columns = [*schema.fieldNames(), "_metadata.file_path", "_metadata.file_size"]
        return reduce(DataFrame.unionAll, [part.select(*columns) for part in parts])

    # -- writes ----------------------------------------------------------------------------
    def replace(self, tier: str, entity: Entity, rows: DataFrame | None, replaced: list[str]) -> None:
        """Put ``rows`` in the place of the files ``replaced`` (as ``_metadata.file_path`` names them) of one table."""
        by_day = ("event_date",) if tier == tables.ARCHIVE else ()
        if rows is not None:
            rows = rows.select(*entity.stored_columns, *by_day)
        versions.replace(self.spark, self._location(tier, entity), rows, replaced, by_day)

    def replace_live(self, entity: Entity, rows: DataFrame | None, replaced: list[str]) -> None:
        """Put ``rows``, or nothing, in the place of the live files ``replaced``, a snapshot given by ``live_files``.

        Rows appended to the live table in the meantime are in other files and stay live.
        """
        self.replace(tables.LIVE, entity, rows, [fs.uri(self.spark, f) for f in replaced])

    def append_live(self, entity: Entity, rows: DataFrame) -> None:
        """Append rows to the live table."""
        write_parquet(rows.select(*entity.stored_columns), self.live_location(entity), mode="append")

    def append_archive(self, entity: Entity, rows: DataFrame) -> None:
        """Append stored rows to the archive, partitioned by the UTC date of their creation time.

        The rows are rebalanced by day first: adaptive execution packs small days into a few tasks
        and splits a large day over several, so each day gets few files and no task gets too much.
        """
        dated = rows.select(*entity.stored_columns).withColumn("event_date", utc_date(F.col("creation_time")))
        write_parquet(
            dated.hint("rebalance", "event_date"),
            self.archive_location(entity),
            mode="append",
            partition_by=("event_date",),
        )
