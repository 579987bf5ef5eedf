"""Two-tier lookup of records by key, in bulk.

For each requested key: if exactly one archive row's key equals it ignoring case, that row is the
answer (tier ``archive``); otherwise (no archive match, or several, even if one is exact) a live row
whose key equals it exactly is the answer (tier ``live``); otherwise the key is not found and gives
no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.entities import Entity
from townsquare.functions.text import strip_controls
from townsquare.functions.urls import param
from townsquare.operators.joins import restrict_to_keys


def request_keys(requests: DataFrame, entity: Entity) -> DataFrame:
    """``(request_id, lookup_key)`` for every GET lookup of this entity in a request log.

    The key is the URL-decoded query parameter (``q``, or ``mail`` for users); user keys are also
    stripped of control characters and spaces at both ends. A request without the parameter has
    a null key.
    """
    key = param(F.col("query"), entity.lookup_param)
    if entity.trim_lookup_key:
        key = strip_controls(key)
    return requests.where((F.col("method") == "GET") & (F.col("path") == entity.lookup_path)).select(
        "request_id", key.alias("lookup_key")
    )


def requested_keys(requests: DataFrame, entity: Entity) -> DataFrame:
    """The distinct requested keys of this entity's lookups (``lookup_key``)."""
    return request_keys(requests, entity).where(F.col("lookup_key").isNotNull()).select("lookup_key").distinct()


def tiered_lookup(keys: DataFrame, archive: DataFrame, live: DataFrame, entity: Entity) -> DataFrame:
    """Resolve distinct ``lookup_key`` values to ``(lookup_key, tier, <stored columns>)``.

    Keys that are not found are absent from the result. One pass over the archive: the requested
    keys are joined to it on the lower-cased key (the keys are the small, broadcast side), the
    matches are counted per key, and only keys without exactly one match are joined to the live
    rows that carry a requested key.
    """
    k = entity.key
    stored = entity.stored_columns
    wanted = keys.select("lookup_key").distinct().withColumn("_folded", F.lower("lookup_key"))
    candidates = archive.select(F.lower(F.col(k)).alias("_folded"), F.struct(*stored).alias("_row"))
    # An inner join keeps the requested keys the build side; every key is added once more with no
    # row, so keys without an archive match still get a (zero) count.
    matches = wanted.join(candidates, "_folded").select("_folded", "lookup_key", "_row")
    every_key = wanted.select("_folded", "lookup_key", F.lit(None).cast(candidates.schema["_row"].dataType).alias("_row"))
    per_key = (
        matches.unionByName(every_key)
        .groupBy("_folded", "lookup_key")
        .agg(F.count("_row").alias("_matches"), F.first("_row", ignorenulls=True).alias("_archived"))
    )
    in_live = restrict_to_keys(live.select(*stored), wanted.select(F.col("lookup_key").alias(k)), k)
    live_rows = in_live.select(F.col(k).alias("_live_key"), F.struct(*stored).alias("_live"))
    joined = per_key.join(
        live_rows, (F.col("_matches") != 1) & (F.col("lookup_key") == F.col("_live_key")), "left"
    )
    tier = F.when(F.col("_matches") == 1, F.lit("archive")).when(F.col("_live").isNotNull(), F.lit("live"))
    row = F.when(F.col("_matches") == 1, F.col("_archived")).otherwise(F.col("_live"))
    found = joined.select("lookup_key", tier.alias("tier"), row.alias("_found")).where(F.col("tier").isNotNull())
    return found.select("lookup_key", "tier", *[F.col("_found")[c].alias(c) for c in stored])


def serve_all(
    requests: DataFrame, archives: dict, lives: dict, carry: tuple[str, ...] = (), keep_key: bool = False
) -> DataFrame:
    """One answer per lookup request of any entity: ``(request_id, entity, status, tier, found_key)``.

    All entities share one plan keyed by ``(entity, key)``: the requested keys are read from the
    log in one pass, joined (as the broadcast side) to the key columns of every archive at once,
    counted per key, and the keys without exactly one archive match are joined to the live keys.
    ``archives`` and ``lives`` map each entity to its tier tables; ``carry`` names request columns
    to pass through, and ``keep_key`` adds the requested ``lookup_key``.
    """
    entities = list(archives)
    path = F.col("path")
    entity = F.coalesce(*[F.when(path == e.lookup_path, F.lit(e.name)) for e in entities])
    key = F.coalesce(
        *[
            F.when(
                path == e.lookup_path,
                strip_controls(param(F.col("query"), e.lookup_param)) if e.trim_lookup_key else param(F.col("query"), e.lookup_param),
            )
            for e in entities
        ]
    )
    asked = requests.where((F.col("method") == "GET") & path.isin(*[e.lookup_path for e in entities])).select(
        "request_id", *carry, entity.alias("entity"), key.alias("lookup_key")
    )
    wanted = (
        asked.where(F.col("lookup_key").isNotNull())
        .select("entity", "lookup_key")
        .distinct()
        .withColumn("_folded", F.lower("lookup_key"))
    )

    def union(frames):
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    archived = union(
        [archives[e].select(F.lit(e.name).alias("entity"), F.lower(F.col(e.key)).alias("_folded"), F.col(e.key).alias("_key")) for e in entities]
    )
    matches = wanted.join(archived, ["entity", "_folded"]).select("entity", "_folded", "lookup_key", "_key")
    every_key = wanted.select("entity", "_folded", "lookup_key", F.lit(None).cast("string").alias("_key"))
    per_key = (
        matches.unionByName(every_key)
        .groupBy("entity", "_folded", "lookup_key")
        .agg(F.count("_key").alias("_matches"), F.first("_key", ignorenulls=True).alias("_archived"))
    )
    live_keys = union([lives[e].select(F.lit(e.name).alias("entity"), F.col(e.key).alias("lookup_key")) for e in entities])
    in_live = live_keys.join(wanted.select("entity", "lookup_key"), ["entity", "lookup_key"], "left_semi").withColumn(
        "_in_live", F.lit(True)
    )
    resolved = per_key.join(in_live, ["entity", "lookup_key"], "left").select(
        "entity",
        "lookup_key",
        F.when(F.col("_matches") == 1, F.lit("archive")).when(F.col("_in_live"), F.lit("live")).alias("tier"),
        F.when(F.col("_matches") == 1, F.col("_archived")).when(F.col("_in_live"), F.col("lookup_key")).alias("found_key"),
    )
    answered = asked.join(resolved, ["entity", "lookup_key"], "left")
    return answered.select(
        "request_id",
        "entity",
        F.when(F.col("tier").isNotNull(), F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
        "tier",
        "found_key",
        *carry,
        *(["lookup_key"] if keep_key else []),
    )
