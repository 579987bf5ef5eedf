"""Erasing users: everything about them is exported, then removed from both tiers.

Removed are the users' own rows, their posts, likes and locations, messages from or to them, and all likes of their
posts. The job

1. finishes ingest runs that stopped half-way, so that they can't bring rows back later;
2. exports the rows, per entity, and commits the export;
3. rewrites just the files that hold such rows, one table after the other, each in one step.

A run that stops can be repeated with the same emails: what earlier exports hold counts as erased, so likes of posts
that are gone already are still found, and all exports together are complete. Rows that arrive during the run are
in files of their own and stay; repeat the job to erase what its users sent meanwhile. Replaced files aren't read
any more but stay on storage, as do the logs of ingest runs and topics. ``versions.retired_files`` lists the former;
whoever has to fulfil the request must delete them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townsquare.entities import LIKE, LOCATION, MESSAGE, POST, USER, Entity
from townsquare.plans import ingest
from townsquare.plans.parallel import run_all
from townsquare.sources import tables
from townsquare.sources.files import write_parquet
from townsquare.sources.store import TierStore

#: Fields that name the users a row is about.
NAMED_IN = {USER: ("email",), POST: ("author",), MESSAGE: ("author", "receiver"), LIKE: ("author",), LOCATION: ("author",)}
TIERS = (tables.ARCHIVE, tables.LIVE)
INGEST_LEDGERS = ("ingest_status", "request_ingest")
EMAILS = ("promo.desk@example.net", "city.guide@example.org")


def export_schema(entity: Entity) -> T.StructType:
    """Columns of the export: the stored ones, and where the row lay."""
    place = [T.StructField("tier", T.StringType()), T.StructField("file_path", T.StringType())]
    return T.StructType(list(entity.stored.fields) + place)


def exports(store: TierStore, emails: Sequence[str]) -> ingest.Ledger:
    """The committed exports of one set of emails."""
    name = hashlib.sha256("\n".join(sorted(set(emails))).encode()).hexdigest()[:16]
    return ingest.Ledger(store, f"erasures/{name}")


def exported(store: TierStore, emails: Sequence[str], entity: Entity) -> DataFrame:
    """Everything that was exported about these users: the stored columns and the tier."""
    return exports(store, emails).read(entity.name, export_schema(entity)).drop("file_path").distinct()


def marked(store: TierStore, tier: str, entity: Entity, emails: Sequence[str], posts: DataFrame) -> DataFrame:
    """A table with its files and ``erased``, true for rows to remove; ``posts`` holds the ids of the users' posts."""
    rows = store.read_with_files(tier, entity)
    about: Column = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).isin(*emails), F.lit(False)) for c in NAMED_IN[entity]])
    if entity is LIKE:
        gone = posts.select(F.col("id").alias("post_id")).distinct().withColumn("_gone", F.lit(True))
        rows, about = rows.join(gone, "post_id", "left"), about | F.col("_gone").isNotNull()
    return rows.withColumn("erased", about)


def erase(store: TierStore, emails: Sequence[str]) -> DataFrame:
    """Export and remove everything about the users with these emails, compared exactly.

    One row per entity and tier: ``(entity, tier, removed, remaining)`` of this run.
    """
    for name in INGEST_LEDGERS:
        ingest.recover(store, ingest.Ledger(store, name))
    ledger = exports(store, emails)
    run = ledger.new_run()

    def export(entity: Entity, posts: DataFrame) -> DataFrame:
        found = [marked(store, tier, entity, emails, posts).where("erased").withColumn("tier", F.lit(tier)) for tier in TIERS]
        names = export_schema(entity).fieldNames()
        write_parquet(reduce(DataFrame.unionAll, [part.select(*names) for part in found]), f"{run}/{entity.name}", mode="errorifexists")
        return store.spark.read.schema(export_schema(entity)).parquet(f"{run}/{entity.name}")

    # Posts first: likes are removed with them, also with those that an earlier run has removed already.
    earlier = ledger.read(POST.name, export_schema(POST)).select("id")
    rows = {POST: export(POST, earlier)}
    posts = earlier.union(rows[POST].select("id"))
    others = (USER, MESSAGE, LIKE, LOCATION)
    rows.update(zip(others, run_all([lambda e=e: export(e, posts) for e in others])))
    ledger.commit(run)

    def remove(entity: Entity) -> list[tuple[str, str, int]]:
        files = rows[entity].groupBy("tier", "file_path").count().collect()
        for tier in TIERS:
            replaced = [f.file_path for f in files if f.tier == tier]
            if replaced:
                kept = marked(store, tier, entity, emails, posts).where(F.col("file_path").isin(replaced) & ~F.col("erased"))
                store.replace(tier, entity, kept.hint("rebalance", "event_date") if tier == tables.ARCHIVE else kept, replaced)
        return [(entity.name, tier, sum(f["count"] for f in files if f.tier == tier)) for tier in TIERS]

    removed = [count for counts in run_all([lambda e=e: remove(e) for e in rows]) for count in counts]
    remaining = reduce(
        DataFrame.unionAll,
        [store.read(t, e).agg(F.count("*").alias("remaining")).select(F.lit(e.name).alias("entity"), F.lit(t).alias("tier"), "remaining") for e in rows for t in TIERS],
    )
    counts = store.spark.createDataFrame(removed, "entity string, tier string, removed long")
    return counts.join(remaining, ["entity", "tier"])


def erase_users(spark: SparkSession, root: str, emails: Sequence[str] = EMAILS) -> DataFrame:
    """Erase users from a copy of the given tables; return the rows removed and remaining per entity and tier."""
    return erase(ingest.store_over(spark, root, "erase-users"), emails)


def _erase_users_sql() -> str:
    """Reference SQL (DuckDB dialect) for the default emails."""
    emails = ", ".join(f"'{email}'" for email in EMAILS)
    posts = f"SELECT id FROM {{tier}}_posts WHERE author IN ({emails})"
    posts = " UNION ALL ".join(posts.format(tier=tier) for tier in TIERS)
    parts = []
    for entity, fields in NAMED_IN.items():
        about = " OR ".join(f"coalesce({field} IN ({emails}), false)" for field in fields)
        if entity is LIKE:
            about += f" OR coalesce(post_id IN ({posts}), false)"
        parts += [
            f"SELECT '{entity.name}' AS entity, '{tier}' AS tier, count(*) FILTER ({about}) AS removed, "
            f"count(*) FILTER (NOT ({about})) AS remaining FROM {tier}_{entity.plural}"
            for tier in TIERS
        ]
    return " UNION ALL ".join(parts)


ERASE_USERS_SQL = _erase_users_sql()
