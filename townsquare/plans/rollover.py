"""Rolling the live tier into the archive, one entity or all of them.

For one entity, against a tier store:

1. pin the files of the live table;
2. append the pinned rows whose key the archive lacks to the archive, partitioned by UTC day;
3. put something else in the place of the pinned files: nothing for activity entities, and for users (who
   are never purged) the archived rows. Files that were appended to the live table after step 1 aren't
   among the replaced ones, so rows arriving at any moment of the run stay live.

Nothing is overwritten or deleted. The archive append is one Spark write job, committed whole or
not at all; a run that stops after it is completed by running it again: the append then finds
nothing new, and the purge proceeds. Running it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.entities import ENTITIES, Entity
from townsquare.operators.archive import unarchived
from townsquare.plans.parallel import run_all
from townsquare.sources import tables
from townsquare.sources.store import TierStore


def purge(store: TierStore, entity: Entity) -> None:
    """Rewrite an entity's live table without the rows whose key is archived."""
    pinned = store.live_files(entity)
    live = store.read_live(entity, pinned)
    kept = unarchived(live, store.read_archive(entity), entity)
    store.replace_live(entity, kept, pinned)


def rollover(store: TierStore, entity: Entity) -> None:
    """Move one entity's live rows into the archive (see the module description)."""
    pinned = store.live_files(entity)
    live = store.read_live(entity, pinned)
    store.append_archive(entity, unarchived(live, store.read_archive(entity), entity))
    if entity.retain_live:
        store.replace_live(entity, store.read_archive(entity).select(*entity.stored_columns), pinned)
    else:
        # Every pinned row is archived now: its key was archived already, or it was just appended.
        store.replace_live(entity, None, pinned)


def rollover_all(store: TierStore, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Roll every entity and return ``(entity, tier, rows)`` counts.

    The entities' tables are independent, so their rollovers run side by side.
    """
    run_all([lambda e=e: rollover(store, e) for e in entities])
    return tier_sizes(store, entities)


def tier_sizes(store: TierStore, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """``(entity, tier, rows)``: the row count of every table of the store, computed by Spark."""
    parts = []
    for e in entities:
        for tier, df in ((tables.ARCHIVE, store.read_archive(e)), (tables.LIVE, store.read_live(e))):
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(e.name).alias("entity"), F.lit(tier).alias("tier"), "rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
