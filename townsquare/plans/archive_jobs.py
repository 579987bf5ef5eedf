"""Archival jobs over a tables folder: restore, purge, rollover of one entity or all, and a cycle.

The jobs that change tiers copy the tables they need into a new store under the session's
checkpoint folder and return what the store holds afterwards; the given tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from townsquare.entities import ENTITIES, entity as entity_named
from townsquare.operators.archive import merge_tiers
from townsquare.plans import ingest as runs
from townsquare.plans import rollover as roll
from townsquare.sources import tables


def archive_restore(spark: SparkSession, root: str, entity: str = "post") -> DataFrame:
    """Archive rows plus live rows whose key is not archived (the archived row wins a clash)."""
    e = entity_named(entity)
    return merge_tiers(tables.read_archive(spark, root, e), tables.read_live(spark, root, e), e)


def live_purge(spark: SparkSession, root: str, entity: str = "post") -> DataFrame:
    """Rewrite an activity entity's live table without its archived keys; return the new live table."""
    e = entity_named(entity)
    if e.retain_live:
        raise ValueError("users are never purged from the live tier")
    store = runs.store_over(spark, root, f"purge-{e.plural}")
    roll.purge(store, e)
    return store.read_live(e)


def archive_rollover(spark: SparkSession, root: str, entity: str = "post") -> DataFrame:
    """Roll one entity's live table into its archive; return the archive after the run."""
    e = entity_named(entity)
    store = runs.store_over(spark, root, f"rollover-{e.plural}")
    roll.rollover(store, e)
    return store.read_archive(e)


def archive_all(spark: SparkSession, root: str) -> DataFrame:
    """Roll all five entities into the archive; return ``(entity, tier, rows)`` after the run."""
    store = runs.store_over(spark, root, "archive-all")
    return roll.rollover_all(store)


def ingest_and_roll(spark: SparkSession, root: str) -> DataFrame:
    """One service cycle: ingest the inbound table, then roll every entity into the archive.

    Returns ``(entity, tier, rows)`` at the end of the cycle.
    """
    store = runs.store_over(spark, root, "ingest-and-roll")
    runs.ingest(store, tables.read_inbound(spark, root))
    return roll.rollover_all(store, ENTITIES)


# Reference SQL (DuckDB dialect) for the default parameters.

ARCHIVE_RESTORE_SQL = """
SELECT id, creation_time, author, text FROM archive_posts
UNION ALL
SELECT id, creation_time, author, text FROM live_posts WHERE id NOT IN (SELECT id FROM archive_posts)
"""

LIVE_PURGE_SQL = "SELECT id, creation_time, author, text FROM live_posts WHERE id NOT IN (SELECT id FROM archive_posts)"

ARCHIVE_ROLLOVER_SQL = """
SELECT id, creation_time, author, text, event_date FROM archive_posts
UNION ALL
SELECT id, creation_time, author, text, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM live_posts WHERE id NOT IN (SELECT id FROM archive_posts)
"""


def _tier_sizes_sql() -> str:
    parts = []
    for e in ENTITIES:
        k = e.key
        archive_after = (
            f"(SELECT {k} FROM archive_{e.plural} UNION ALL "
            f"SELECT {k} FROM live_{e.plural} WHERE {k} NOT IN (SELECT {k} FROM archive_{e.plural}))"
        )
        parts.append(f"SELECT '{e.name}' AS entity, 'archive' AS tier, count(*) AS rows FROM {archive_after}")
        live_rows = f"(SELECT count(*) FROM {archive_after})" if e.retain_live else "0"
        parts.append(f"SELECT '{e.name}' AS entity, 'live' AS tier, CAST({live_rows} AS BIGINT) AS rows")
    return " UNION ALL ".join(parts)


ARCHIVE_ALL_SQL = _tier_sizes_sql()


def _cycle_sizes_sql() -> str:
    from townsquare.plans.ingest_jobs import insert_sql

    parts = []
    for e in ENTITIES:
        k = e.key
        live_after_ingest = f"(SELECT {k} FROM live_{e.plural} UNION ALL SELECT {k} FROM ({insert_sql(e)}))"
        archive_after = (
            f"(SELECT {k} FROM archive_{e.plural} UNION ALL "
            f"SELECT {k} FROM {live_after_ingest} WHERE {k} NOT IN (SELECT {k} FROM archive_{e.plural}))"
        )
        parts.append(f"SELECT '{e.name}' AS entity, 'archive' AS tier, count(*) AS rows FROM {archive_after}")
        live_rows = f"(SELECT count(*) FROM {archive_after})" if e.retain_live else "0"
        parts.append(f"SELECT '{e.name}' AS entity, 'live' AS tier, CAST({live_rows} AS BIGINT) AS rows")
    return " UNION ALL ".join(parts)


INGEST_AND_ROLL_SQL = _cycle_sizes_sql()
