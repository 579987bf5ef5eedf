"""Counting brand mentions per hour while posts and messages arrive.

Only the first arrival of an id counts, however much later another one comes. Spark's state store remembers one small
row per id for ever: when it first and last arrived, and which brands its first text names. An id whose first and
last batch are the same is new, and only new ids are counted. (A batch's time is kept in the checkpoint, so it is the
same when the batch is replayed.) The counts of each batch are committed under its number, and a replayed batch
finds them there.

State is kept on the executors' disks (RocksDB) and saved to the checkpoint, so it isn't bound by their memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from townsquare.entities import INBOUND_SCHEMA, MESSAGE, POST
from townsquare.functions.text import mentions
from townsquare.operators.ingest import with_problems
from townsquare.plans.ingest import Ledger
from townsquare.plans.ingest_jobs import INGEST_REJECTS_SQL
from townsquare.plans.search_jobs import DATA_BRANDS
from townsquare.sources import fs, topics
from townsquare.sources.files import session_conf, write_parquet
from townsquare.sources.store import TierStore

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
LEDGER = "brand_watch"
HOUR_MILLIS = 3_600_000
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("posts", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)


def first_arrivals(inbound: DataFrame, brands: Sequence[str]) -> DataFrame:
    """A row per topic and id of the posts and messages: its first arrival's hour and brands, and when it was seen."""
    valid = with_problems(inbound.where(F.col("topic").isin(POST.name, MESSAGE.name))).where("reason IS NULL")
    field = lambda name: F.coalesce(F.col("post_event")[name], F.col("message_event")[name])
    hour = F.timestamp_millis(F.floor(field("creationTime") / HOUR_MILLIS) * HOUR_MILLIS)
    named = F.filter(F.array(*[F.lit(b) for b in brands]), lambda b: mentions(field("text"), b))
    rows = valid.select("topic", "key", "arrival_seq", F.struct(hour.alias("hour_start"), named.alias("brands")).alias("mention"))
    rows = rows.withColumn("batch_time", F.current_timestamp())
    return rows.groupBy("topic", "key").agg(
        F.min_by("mention", "arrival_seq").alias("mention"), F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )


def start_watch(
    store: TierStore, inbound_location: str, checkpoint: str, brands: Sequence[str] = DATA_BRANDS, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Start counting mentions in the inbound table's posts and messages; see ``mention_counts`` for the result so far."""
    spark, ledger = store.spark, Ledger(store, LEDGER)
    stream = topics.table_stream(spark, inbound_location, INBOUND_SCHEMA, max_files_per_trigger)

    def count(changed: DataFrame, batch_id: int) -> None:
        name = topics.stream_id(spark, checkpoint)
        if ledger.batch_runs(batch_id, name):
            changed.write.format("noop").mode("overwrite").save()  # counted before, but the state has to follow
            return
        new = changed.where("first_seen = last_seen").select("topic", "mention.hour_start", F.explode("mention.brands").alias("brand"))
        counts = new.groupBy("brand", "hour_start").agg(
            F.count_if(F.col("topic") == POST.name).alias("posts"), F.count_if(F.col("topic") == MESSAGE.name).alias("messages")
        )
        run = ledger.new_batch_run(batch_id, name)
        write_parquet(counts, f"{run}/counts", mode="errorifexists")
        ledger.commit(run)

    writer = first_arrivals(stream, brands).writeStream.outputMode("update").foreachBatch(count)
    with session_conf(spark, STATE_ON_DISK):
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def mention_counts(store: TierStore) -> DataFrame:
    """``(brand, hour_start, posts, messages)`` counted so far, for every brand and UTC hour with a mention."""
    counts = Ledger(store, LEDGER).read("counts", COUNT_SCHEMA)
    return counts.groupBy("brand", "hour_start").agg(F.sum("posts").alias("posts"), F.sum("messages").alias("messages"))


def brand_watch(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the inbound table for brands until it is drained; return the counts."""
    store = TierStore(spark, fs.run_folder(spark, "brand-watch"))
    location = f"{root.rstrip('/')}/inbound_events"
    start_watch(store, location, store.folder("checkpoints/watch"), max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return mention_counts(store)


# Reference SQL (DuckDB dialect) for the default brands.
BRAND_WATCH_SQL = f"""
WITH found AS (
  SELECT topic, coalesce(post_event.id, message_event.id) AS id, coalesce(post_event.text, message_event.text) AS text,
         make_timestamptz(coalesce(post_event.creationTime, message_event.creationTime) // {HOUR_MILLIS} * {HOUR_MILLIS * 1000}) AS hour_start
  FROM inbound_events WHERE topic IN ('post', 'message') AND arrival_seq NOT IN (SELECT arrival_seq FROM ({INGEST_REJECTS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY arrival_seq) = 1
)
SELECT brand, hour_start, count(*) FILTER (topic = 'post') AS posts, count(*) FILTER (topic = 'message') AS messages
FROM found JOIN (SELECT unnest({list(DATA_BRANDS)}) AS brand) ON contains(lower(text), lower(brand)) GROUP BY ALL
"""
