"""Replaying a whole request log in received order, as one Spark job.

Requests are ordered by ``(received_at, request_id)``. Every request gets one answer row:

* **POST** - intake accepts (201) or rejects (400) the body; an accepted event is stored when it
  is the earliest request of its key and live did not hold the key before the replay;
* **GET lookup** - the two-tier rule, where "live" means the live tier *at that moment*: the live
  table before the replay plus every event stored by an earlier POST;
* **GET search** - the archive search (the archive does not change during a replay).

Rather than stepping through requests one by one, the replay is expressed with joins: the stores
come from the same per-key summary as ingest, and "stored by an earlier POST" is a join on the key
with a condition on the request position (an as-of join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.entities import ENTITIES, MESSAGE, POST
from townsquare.operators import ingest as ingest_ops
from townsquare.operators import intake as intake_ops
from townsquare.operators import lookup
from townsquare.operators.serve_search import SEARCH_PATHS, serve_searches
from townsquare.sources import fs, tables
from townsquare.sources.files import write_parquet

POSITION = "_pos"

ANSWER_COLUMNS = (
    "request_id",
    "received_at",
    "method",
    "path",
    "action",
    "status",
    "entity",
    "key",
    "tier",
    "stored",
    "message_hits",
    "post_hits",
)


def _answer(df: DataFrame, **values) -> DataFrame:
    cols = []
    for name in ANSWER_COLUMNS:
        if name in values:
            cols.append(values[name].alias(name))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).alias(name))
    return df.select(*cols)


def replay(requests: DataFrame, live: dict, archive: dict) -> DataFrame:
    """Answer every request of ``requests`` against the given tiers (dicts keyed by entity).

    The events of the POST requests, and then what became of them, are written to run folders: both
    are read several times, and parsing bodies is the dearest step.
    """
    spark = requests.sparkSession

    def written(rows: DataFrame, label: str) -> DataFrame:
        folder = fs.run_folder(spark, label)
        write_parquet(rows, folder, mode="errorifexists")
        return spark.read.schema(rows.schema).parquet(folder)

    events = written(intake_ops.as_inbound(intake_ops.classify(requests)), "replay-events")
    decided = ingest_ops.decide(events.withColumn(POSITION, F.struct("arrived_at", "arrival_seq")), live, POSITION)
    outcomes = written(decided.select(POSITION, "topic", "key", "stored"), "replay-outcomes")

    asked = requests.where("method = 'POST'").withColumn("entity", intake_ops.topic_of(F.col("path")))
    accepted = outcomes.select(F.col(POSITION)["arrival_seq"].alias("request_id"), "key", "stored")
    posts = _answer(
        asked.join(accepted, "request_id", "left"),
        action=F.lit("intake"),
        status=F.when(F.col("stored").isNotNull(), F.lit(201)).otherwise(F.lit(400)).cast("int"),
        stored=F.coalesce(F.col("stored"), F.lit(False)),
    )

    logged = ("received_at", "method", "path")
    served = lookup.serve_all(requests, archive, live, carry=logged, keep_key=True)
    earlier = outcomes.where("stored").select(
        F.col("topic").alias("_event_entity"), F.col("key").alias("_event_key"), F.col(POSITION).alias("_event_pos")
    )
    joined = served.join(
        earlier,
        F.col("tier").isNull()
        & (F.col("entity") == F.col("_event_entity"))
        & (F.col("lookup_key") == F.col("_event_key"))
        & (F.col("_event_pos") < F.struct("received_at", "request_id")),
        "left",
    )
    tier = F.coalesce(F.col("tier"), F.when(F.col("_event_key").isNotNull(), F.lit("live")))
    gets = _answer(
        joined,
        action=F.lit("lookup"),
        status=F.when(tier.isNotNull(), F.lit(200)).otherwise(F.lit(404)).cast("int"),
        key=F.coalesce(F.col("found_key"), F.col("_event_key")),
        tier=tier,
        stored=F.lit(None).cast("boolean"),
    )

    searches = _answer(serve_searches(requests, archive[MESSAGE], archive[POST], carry=logged), action=F.lit("search"))

    handled_gets = [e.lookup_path for e in ENTITIES] + list(SEARCH_PATHS)
    unknown = (F.col("method") != "POST") & ~(
        (F.col("method") == "GET") & F.col("path").isin(*handled_gets)
    )
    others = _answer(requests.where(unknown), action=F.lit("unknown"), status=F.lit(404).cast("int"))
    return posts.unionByName(gets).unionByName(searches).unionByName(others)


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay the request log of a tables folder; one answer row per request.

    Columns: request_id, received_at, method, path, action (intake, lookup, search or unknown),
    status (201/400 for intake, 200/404 for lookups, 200/404/403/400 for searches), entity, key
    (the stored event's key, or the key a lookup found), tier (archive or live), stored, and the
    message and post hit counts of a search.
    """
    live = {e: tables.read_live(spark, root, e) for e in ENTITIES}
    archive = {e: tables.read_archive(spark, root, e) for e in ENTITIES}
    return replay(tables.read_requests(spark, root), live, archive)
