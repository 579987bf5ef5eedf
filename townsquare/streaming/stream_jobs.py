"""Streaming jobs: subscribe to a topic, ingest the inbound topics, run intake over the request log.

Each job reads its input table as a stream with Structured Streaming's file source and keeps a
checkpoint, so a stopped job resumes where it left off. Ingest and intake run their batch logic in
``foreachBatch``, with one ledger folder per batch id: a batch replayed after a failure finds its
committed run and changes nothing, and no micro-batch reads the history of earlier ones.

The jobs here drain what is available (``trigger(availableNow=True)``) and return their result
read back; ``start_*`` functions return the running query for continuous use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from townsquare.entities import ENTITIES, INBOUND_SCHEMA, REQUEST_SCHEMA, Entity, entity as entity_named
from townsquare.functions.time import from_millis
from townsquare.operators.ingest import as_inbound
from townsquare.operators.intake import ACCEPTED
from townsquare.plans import ingest as ingest_runs
from townsquare.plans import intake as intake_runs
from townsquare.plans.ingest_jobs import BATCH_INGEST_SQL
from townsquare.plans.intake_jobs import CLASSIFICATION_SQL, INTAKE_USERS_SQL
from townsquare.sources import fs, tables, topics
from townsquare.sources.channels import Channels
from townsquare.sources.files import write_parquet
from townsquare.sources.store import TierStore

EARLIEST = "earliest"
LATEST = "latest"

_START_SCHEMA = T.StructType([T.StructField("start_after", T.LongType(), True)])


def _start_after(spark: SparkSession, inbound_location: str, checkpoint: str, start: str | None) -> int | None:
    """Arrival sequence a subscription starts after: none for the earliest position, else the
    newest arrival when the subscription was first started (kept beside its checkpoint)."""
    marker = f"{checkpoint.rstrip('/')}/_start"
    if fs.exists(spark, marker):
        row = spark.read.schema(_START_SCHEMA).parquet(marker).first()
        return None if row is None else row["start_after"]
    if start in (None, LATEST) and fs.exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        return None
    if start == EARLIEST:
        value = None
    else:
        inbound = tables.read_parquet(spark, inbound_location, INBOUND_SCHEMA)
        value = inbound.agg(F.max("arrival_seq")).first()[0]
    write_parquet(spark.createDataFrame([(value,)], _START_SCHEMA), marker, mode="errorifexists")
    return value


def subscribe(
    spark: SparkSession,
    inbound_location: str,
    entity: Entity,
    checkpoint: str,
    start: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of one topic's inbound records: ``arrival_seq`` plus the flattened wire fields.

    ``start`` is ``earliest`` or ``latest``; without a checkpoint and without a start position
    the subscription starts at the latest arrival and sees only later ones. With a checkpoint the
    stream resumes after what it already consumed.
    """
    stream = topics.table_stream(spark, inbound_location, INBOUND_SCHEMA, max_files_per_trigger)
    after = _start_after(spark, inbound_location, checkpoint, start)
    mine = stream.where(F.col("topic") == entity.name)
    if after is not None:
        mine = mine.where(F.col("arrival_seq") > F.lit(after))
    record = F.col(f"{entity.name}_event")
    return mine.select("arrival_seq", *[record[f].alias(f) for f in entity.wire_fields])


def event_stream_source(
    spark: SparkSession, root: str, topic: str = "post", start: str = EARLIEST, work: str | None = None
) -> DataFrame:
    """Subscribe to one topic of the inbound table, drain it into a file sink, return the sink read back."""
    e = entity_named(topic)
    work = work or fs.run_folder(spark, f"subscribe-{e.name}")
    stream = subscribe(spark, f"{root.rstrip('/')}/inbound_events", e, f"{work}/checkpoint", start)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/records")
    )
    query.awaitTermination()
    schema = T.StructType([T.StructField("arrival_seq", T.LongType(), True)] + list(e.wire.fields))
    return spark.read.schema(schema).parquet(f"{work}/records")


def event_stream_sink(spark: SparkSession, root: str, topic: str = "post", sink: str | None = None) -> DataFrame:
    """Publish the topic's record column of every inbound row to its topic folder; rows of other
    topics have no such record and are dropped (and counted). Returns the topic read back."""
    e = entity_named(topic)
    sink = sink or fs.run_folder(spark, "topics")
    topics.publish(topics.inbound_records(tables.read_inbound(spark, root), e), e, sink)
    return topics.read_topic(spark, sink, e)


def start_ingest(
    store: TierStore, inbound_location: str, checkpoint: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Start continuous ingest of the inbound table into a store (see ``plans.ingest``)."""
    spark = store.spark
    stream = topics.table_stream(spark, inbound_location, INBOUND_SCHEMA, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_runs.ingest_batch(store, batch, batch_id, stream=topics.stream_id(spark, checkpoint))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the inbound table as a stream into a copy of the live tier and drain it.

    One row per inbound row: ``(arrival_seq, topic, key, stored, confirmed)``.
    """
    store = ingest_runs.store_over(spark, root, "stream-ingest")
    location = f"{root.rstrip('/')}/inbound_events"
    start_ingest(store, location, store.folder("checkpoints/ingest"), max_files_per_trigger).awaitTermination()
    status = ingest_runs.read_status(store)
    everything = tables.read_parquet(spark, location, INBOUND_SCHEMA).select("arrival_seq")
    return ingest_runs.live_status_flags(status.join(everything, "arrival_seq", "left_semi"))


def start_intake(
    store: TierStore, requests_location: str, checkpoint: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Start continuous intake of the request log into a store's event sinks and quarantine."""
    spark = store.spark
    stream = topics.table_stream(spark, requests_location, REQUEST_SCHEMA, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        intake_runs.intake_batch(store, batch, batch_id, stream=topics.stream_id(spark, checkpoint))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_intake(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run intake over the request log as a stream and drain it.

    One row per POST request: ``(request_id, topic, status, reason)``.
    """
    store = TierStore(spark, fs.run_folder(spark, "stream-intake"))
    location = f"{root.rstrip('/')}/api_requests"
    start_intake(store, location, store.folder("checkpoints/intake"), max_files_per_trigger).awaitTermination()
    return intake_runs.read_status(store)


def start_topic_ingest(store: TierStore, checkpoint: str, ledger_name: str = "request_ingest", trigger=None) -> StreamingQuery:
    """Start following the entities' topics and storing their events in the live tier (see ``plans.ingest``)."""
    stream = store.channels.follow(store.spark, [e.name for e in ENTITIES])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_runs.ingest_batch(
            store, as_inbound(batch), batch_id, ledger_name=ledger_name, stream=topics.stream_id(store.spark, checkpoint)
        )

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def request_outcomes(store: TierStore, ledger_name: str = "request_ingest") -> DataFrame:
    """``(request_id, topic, accepted, stored, confirmed)`` of every POST request that has gone through intake.

    An accepted request that ingest hasn't reached yet is neither stored nor confirmed.
    """
    requests = intake_runs.read_status(store).select("request_id", "topic", (F.col("status") == ACCEPTED).alias("accepted"))
    stored = ingest_runs.read_status(store, ledger_name).select(F.col("arrival_seq").alias("request_id"), "stored", "confirmed")
    flags = [F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in ("stored", "confirmed")]
    return requests.join(stored, "request_id", "left").select("request_id", "topic", "accepted", *flags)


def stream_requests_to_live(
    spark: SparkSession, root: str, channels: Channels | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The whole write path as two streams joined only by topics, over a copy of the live tier.

    One turns the request log into events on a topic per entity; the other follows these topics into the live
    tables. Both drain what there is; ``start_intake`` and ``start_topic_ingest`` with a ``trigger`` run on. The result has
    a row per POST request (see ``request_outcomes``).
    """
    store = TierStore(spark, fs.run_folder(spark, "requests-to-live"), base=root, channels=channels)
    location = f"{root.rstrip('/')}/api_requests"
    start_intake(store, location, store.folder("checkpoints/intake"), max_files_per_trigger).awaitTermination()
    start_topic_ingest(store, store.folder("checkpoints/topics")).awaitTermination()
    return request_outcomes(store)


def start_subscriber(channels: Channels, spark: SparkSession, folder: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Start following the confirmation topics and noting in ``folder`` which record was confirmed when."""
    created = F.from_json("record", "creationTime long")["creationTime"]
    notes = channels.follow(spark, [e.confirm_topic for e in ENTITIES]).select(
        "topic", "key", "source", "seq", from_millis(created).alias("creation_time")
    )
    writer = notes.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(folder)


def confirmed_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(topic, key, confirmations, creation_time)`` of what a subscriber has noted; repeated messages count once."""
    notes = spark.read.schema("topic string, key string, source string, seq long, creation_time timestamp").parquet(folder)
    once = notes.groupBy("topic", "key", "source", "seq").agg(F.min("creation_time").alias("creation_time"))
    return once.groupBy("topic", "key").agg(F.count("*").alias("confirmations"), F.min("creation_time").alias("creation_time"))


def track_confirmations(spark: SparkSession, root: str, batch_until: int | None = None) -> DataFrame:
    """Ingest the inbound table partly as a batch and then as a stream, and follow the confirmations of both.

    The batch takes the rows up to arrival ``batch_until``, by default half of the range. The stream reads the whole
    table and decides only what the batch has not.
    """
    store = ingest_runs.store_over(spark, root, "confirmations")
    inbound = tables.read_inbound(spark, root)
    if batch_until is None:
        first, last = inbound.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
        batch_until = 0 if first is None else (first + last) // 2
    ingest_runs.ingest(store, inbound.where(F.col("arrival_seq") <= batch_until))
    start_ingest(store, f"{root.rstrip('/')}/inbound_events", store.folder("checkpoints/ingest")).awaitTermination()
    start_subscriber(store.channels, spark, store.folder("subscriber"), store.folder("checkpoints/subscriber")).awaitTermination()
    return confirmed_records(spark, store.folder("subscriber"))


# Reference SQL (DuckDB dialect) for the default parameters.

EVENT_STREAM_SOURCE_SQL = (
    "SELECT arrival_seq, post_event.id AS id, post_event.creationTime AS creationTime, "
    "post_event.author AS author, post_event.text AS text FROM inbound_events WHERE topic = 'post'"
)

EVENT_STREAM_SINK_SQL = (
    "SELECT post_event.id AS id, post_event.creationTime AS creationTime, post_event.author AS author, "
    "post_event.text AS text FROM inbound_events WHERE post_event IS NOT NULL AND post_event.id IS NOT NULL "
    "AND post_event.creationTime IS NOT NULL AND post_event.author IS NOT NULL AND post_event.text IS NOT NULL"
)

STREAM_REQUESTS_TO_LIVE_SQL = f"""
WITH asked AS (SELECT request_id, topic, status = 'accepted' AS accepted FROM ({CLASSIFICATION_SQL})),
u AS (
  SELECT request_id, email, make_timestamptz(creationTime * 1000) AS creation_time, firstName, lastName, nickname, verified
  FROM ({INTAKE_USERS_SQL})
),
first AS (SELECT * FROM u WHERE email NOT IN (SELECT email FROM live_users)
          QUALIFY row_number() OVER (PARTITION BY email ORDER BY request_id) = 1),
final AS (SELECT email, creation_time, firstname, lastname, nickname, verified FROM live_users
          UNION ALL SELECT * EXCLUDE (request_id) FROM first),
users AS (
  SELECT u.request_id, u.request_id IN (SELECT request_id FROM first) AS stored,
         coalesce(u.creation_time = f.creation_time AND u.firstName = f.firstname AND u.lastName = f.lastname
                  AND u.nickname = f.nickname AND u.verified = f.verified, false) AS confirmed
  FROM u JOIN final f ON u.email = f.email
)
SELECT request_id, topic, accepted, coalesce(stored, accepted) AS stored, coalesce(confirmed, accepted) AS confirmed
FROM asked LEFT JOIN users USING (request_id)
"""

_CONFIRM_TOPIC = "CASE topic " + " ".join(f"WHEN '{e.name}' THEN '{e.confirm_topic}'" for e in ENTITIES) + " END"
_CREATED = "coalesce(" + ", ".join(f"{e.name}_event.creationTime" for e in ENTITIES) + ")"
TRACK_CONFIRMATIONS_SQL = f"""
SELECT {_CONFIRM_TOPIC} AS topic, key, count(*) AS confirmations, min(make_timestamptz({_CREATED} * 1000)) AS creation_time
FROM ({BATCH_INGEST_SQL}) JOIN (SELECT * EXCLUDE (topic) FROM inbound_events) USING (arrival_seq)
WHERE confirmed GROUP BY ALL
"""
