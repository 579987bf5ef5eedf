"""Keyed union and difference of the two tiers.

Keys are compared exactly (case and white space count). The archive is the big side; the live tier
holds only what arrived since the last rollover, so every plan here first narrows the archive to
the keys live holds - a semi join that scans the archive's key column but, while the live keys fit
a broadcast, never shuffles the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from townsquare.entities import Entity
from townsquare.operators.joins import restrict_to_keys


def archived_live_keys(archive: DataFrame, live: DataFrame, entity: Entity) -> DataFrame:
    """Keys held by both tiers."""
    k = entity.key
    return restrict_to_keys(archive.select(k), live, k)


def unarchived(live: DataFrame, archive: DataFrame, entity: Entity) -> DataFrame:
    """Live rows whose key the archive does not hold."""
    k = entity.key
    return live.join(archived_live_keys(archive, live, entity), k, "left_anti")


def merge_tiers(archive: DataFrame, live: DataFrame, entity: Entity) -> DataFrame:
    """Every archive row plus every live row whose key is not archived (the archive wins a clash)."""
    cols = entity.stored_columns
    return archive.select(*cols).unionByName(unarchived(live.select(*cols), archive, entity))
