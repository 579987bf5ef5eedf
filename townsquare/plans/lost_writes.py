"""Live records that the next rollover would replace by other content archived under their key.

Writes look only at the live tier, so a key can be stored again after it was archived. The archived row wins at a
rollover; this job finds and saves what would go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.entities import ENTITIES, Entity
from townsquare.operators.joins import restrict_to_keys
from townsquare.plans.parallel import run_all
from townsquare.sources import files, fs, tables


def clashes(archive: DataFrame, live: DataFrame, entity: Entity) -> DataFrame:
    """``(live, changed, archive_time)``: live rows that differ from the archived row with their key.

    ``changed`` names the columns that differ, in alphabetical order. Two nulls are equal. The archive is narrowed to
    the live keys first.
    """
    columns = entity.stored_columns
    archived = restrict_to_keys(archive.select(*columns), live, entity.key).select(F.struct(*columns).alias("archived"))
    stored = live.select(F.struct(*columns).alias("live"))
    differs = [F.when(~F.col(f"live.{c}").eqNullSafe(F.col(f"archived.{c}")), F.lit(c)) for c in sorted(columns)]
    return (
        stored.join(archived, F.col(f"live.{entity.key}") == F.col(f"archived.{entity.key}"))
        .select("live", F.array_compact(F.array(*differs)).alias("changed"), F.col("archived.creation_time").alias("archive_time"))
        .where(F.size("changed") > 0)
    )


def lost_writes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save the live rows that a rollover would lose, and list them: ``(entity, key, changed, live_time, archive_time)``.

    ``folder`` is new; it gets one table per entity, named like ``posts``, with the live rows as they are. Neither tier changes.
    """
    folder = (folder or fs.run_folder(spark, "lost-writes")).rstrip("/")
    findings = fs.run_folder(spark, "lost-writes-found")

    def save(entity: Entity) -> DataFrame:
        lost = clashes(tables.read_archive(spark, root, entity), tables.read_live(spark, root, entity), entity)
        files.write_parquet(lost, f"{findings}/{entity.plural}", mode="errorifexists")
        found = spark.read.schema(lost.schema).parquet(f"{findings}/{entity.plural}")
        files.write_parquet(found.select("live.*"), f"{folder}/{entity.plural}", mode="errorifexists")
        return found.select(
            F.lit(entity.name).alias("entity"), F.col(f"live.{entity.key}").alias("key"), "changed", F.col("live.creation_time").alias("live_time"), "archive_time"
        )

    return reduce(DataFrame.unionByName, run_all([lambda e=e: save(e) for e in ENTITIES]))


# Reference SQL (DuckDB dialect).

LOST_WRITES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{e.name}' AS entity, l.{e.key} AS key, list_filter(["
    + ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in sorted(e.stored_columns))
    + f"], lambda x: x IS NOT NULL) AS changed, l.creation_time AS live_time, a.creation_time AS archive_time FROM live_{e.plural} l JOIN archive_{e.plural} a USING ({e.key})"
    for e in ENTITIES
) + ") WHERE len(changed) > 0"
