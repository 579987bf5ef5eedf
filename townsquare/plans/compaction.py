"""Merging the small files that frequent rollovers leave in each day of the archive.

For each entity, the files that hold rows of one day only and are smaller than the target size are found from
file metadata. Days with several of them are rewritten, all in one job, and the new files take the place of the
old ones in one step. A stop before that step changes nothing, readers never see a row twice or miss one, and rows
appended meanwhile are in files of their own and stay.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.entities import ENTITIES, Entity
from townsquare.plans.parallel import run_all
from townsquare.sources import fs, tables
from townsquare.sources.files import write_parquet
from townsquare.sources.store import TierStore

TARGET_BYTES = 128 << 20


def day_files(store: TierStore, entity: Entity) -> DataFrame:
    """``(event_date, file_path, file_size, rows)`` of an archive; Parquet footers are all that is read."""
    files = store.read_with_files(tables.ARCHIVE, entity).groupBy("event_date", "file_path", "file_size")
    return files.agg(F.count("*").alias("rows"))


def day_sizes(files: DataFrame, count: str) -> DataFrame:
    return files.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count("*").alias(count))


def compact(store: TierStore, entity: Entity, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge an archive's small files; return ``(event_date, rows, files_before, files_after)``.

    A day gets one file, or as many as it has times ``target_bytes``. A second run finds nothing to merge.
    """
    folder = store.folder(f"compactions/{fs.new_name()}-{entity.plural}")
    write_parquet(day_files(store, entity), folder, mode="errorifexists")
    before = store.spark.read.parquet(folder)
    one_day = before.groupBy("file_path").agg(F.count("*").alias("days"), F.min("event_date").alias("event_date"), F.max("file_size").alias("size"))
    small = one_day.where((F.col("days") == 1) & (F.col("size") < target_bytes))
    several = small.groupBy("event_date").agg(F.collect_list("file_path").alias("paths"), F.sum("size").alias("bytes")).where(F.size("paths") > 1)
    # One row per day. The list of files is what the rewrite commits, so the driver needs it.
    merged = [row for row in several.collect() if math.ceil(row.bytes / target_bytes) < len(row.paths)]
    if merged:
        replaced = [path for row in merged for path in row.paths]
        rows = store.read_with_files(tables.ARCHIVE, entity).where(F.col("file_path").isin(replaced))
        # Rows of a day go to one task, those of a large day to several.
        share = F.lit(0)
        for row in merged:
            if row.bytes > target_bytes:
                parts = F.pmod(F.xxhash64(entity.key), F.lit(math.ceil(row.bytes / target_bytes)))
                share = F.when(F.col("event_date") == F.lit(row.event_date), parts).otherwise(share)
        store.replace(tables.ARCHIVE, entity, rows.repartition("event_date", share), replaced)
    after = day_sizes(day_files(store, entity), "files_after").drop("rows")
    return day_sizes(before, "files_before").join(after, "event_date").select("event_date", "rows", "files_before", "files_after")


def compact_all(store: TierStore, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Compact the archives of all entities side by side: ``(entity, event_date, rows, files_before, files_after)``."""
    results = run_all([lambda e=e: compact(store, e) for e in entities])
    named = [result.select(F.lit(e.name).alias("entity"), "*") for e, result in zip(entities, results)]
    out = named[0]
    for part in named[1:]:
        out = out.unionByName(part)
    return out
