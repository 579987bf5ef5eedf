"""Intake runs: validate and stamp POST requests, exactly once per request.

Like ingest, an intake run keeps a ledger (``intake_status/``) of the requests it processed; a
run handles only requests not in it. Each run folder holds, committed together:

* ``classified/``: every POST request it handled with its status, reject reason and field, and
  the wire fields of an accepted request;
* ``rejects/``: ``(request_id, path, reason, field)``, the quarantine.

The accepted requests' wire events are then published on the store's topics, one per entity, and the run is
marked applied. A run that stopped in between is published again by the next one.

Event ids are derived from the request, so even a run repeated from scratch gives every accepted
request the same id it had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townsquare.entities import ENTITIES, INBOUND_COLUMN, INBOUND_SCHEMA, Entity
from townsquare.operators import intake as ops
from townsquare.plans.ingest import Ledger
from townsquare.sources.files import write_parquet
from townsquare.sources.store import TierStore

INTAKE_LEDGER = "intake_status"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
    ]
)


def _classified_schema() -> T.StructType:
    """Status, reject detail and every entity's wire fields (null where n/a), one row per request."""
    fields = [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
    ]
    seen = {f.name for f in fields}
    for e in ENTITIES:
        for f in e.wire.fields:
            if f.name not in seen:
                fields.append(f)
                seen.add(f.name)
    return T.StructType(fields)


CLASSIFIED_SCHEMA = _classified_schema()


def _classified_rows(classified: DataFrame) -> DataFrame:
    """Each request's status and, for an accepted one, its wire fields."""
    return ops.wide_events(classified).select(*CLASSIFIED_SCHEMA.fieldNames())


def publish_run(store: TierStore, ledger: Ledger, run: str) -> None:
    """Publish a committed run's events on their entities' topics."""
    classified = store.spark.read.schema(CLASSIFIED_SCHEMA).parquet(f"{run}/classified")
    store.channels.publish(ops.event_messages(classified), ledger.name)
    ledger.mark_applied(run)


def recover(store: TierStore, ledger: Ledger) -> None:
    """Publish the events of every committed run that stopped before it had."""
    for run in ledger.unapplied():
        publish_run(store, ledger, run)


def _write_run(store: TierStore, ledger: Ledger, run: str, pending: DataFrame) -> None:
    """Classify ``pending`` once, write the rejects beside it, commit both together, and publish the events."""
    write_parquet(_classified_rows(ops.classify(pending)), f"{run}/classified", mode="errorifexists")
    classified = store.spark.read.schema(CLASSIFIED_SCHEMA).parquet(f"{run}/classified")
    write_parquet(
        classified.where(F.col("status") == ops.REJECTED).select("request_id", "path", "reason", "field"),
        f"{run}/rejects",
        mode="errorifexists",
    )
    ledger.commit(run, classified.agg(F.max("request_id")).first()[0])
    publish_run(store, ledger, run)


def intake(store: TierStore, requests: DataFrame, ledger_name: str = INTAKE_LEDGER) -> DataFrame:
    """Run intake over the POST requests not processed yet; return the status of every POST request.

    Requests past the largest id handled so far go straight through; earlier ones are processed
    unless a committed run has classified them.
    """
    ledger = Ledger(store, ledger_name)
    recover(store, ledger)
    pending = ledger.without_decided(requests, "classified", CLASSIFIED_SCHEMA, "request_id")
    _write_run(store, ledger, ledger.new_run(), pending)
    posts = requests.where(F.col("method") == "POST").select("request_id")
    return read_status(store, ledger_name).join(posts, "request_id", "left_semi")


def intake_batch(store: TierStore, batch: DataFrame, batch_id: int, ledger_name: str = INTAKE_LEDGER, stream: str = "") -> None:
    """Run intake over one micro-batch exactly once; a replayed batch finds its committed run."""
    ledger = Ledger(store, ledger_name)
    recover(store, ledger)
    if ledger.batch_runs(batch_id, stream):
        return
    pending = ledger.without_decided(batch, "classified", CLASSIFIED_SCHEMA, "request_id")
    _write_run(store, ledger, ledger.new_batch_run(batch_id, stream), pending)


def read_status(store: TierStore, ledger_name: str = INTAKE_LEDGER) -> DataFrame:
    """``(request_id, topic, status, reason)`` of every POST request intake has processed."""
    return Ledger(store, ledger_name).read("classified", CLASSIFIED_SCHEMA).select(*STATUS_SCHEMA.fieldNames())


def read_events(store: TierStore, entity: Entity, ledger_name: str = INTAKE_LEDGER) -> DataFrame:
    """Every wire event intake has emitted for one topic, with its ``request_id``."""
    classified = Ledger(store, ledger_name).read("classified", CLASSIFIED_SCHEMA)
    return classified.where((F.col("topic") == entity.name) & (F.col("status") == ops.ACCEPTED)).select("request_id", *entity.wire_fields)


def read_rejects(store: TierStore, ledger_name: str = INTAKE_LEDGER) -> DataFrame:
    """The quarantine: every rejected POST request with its reason and offending field."""
    return Ledger(store, ledger_name).read("rejects", REJECT_SCHEMA)


def events_as_inbound(store: TierStore, ledger_name: str = INTAKE_LEDGER) -> DataFrame:
    """All emitted events in the inbound-event shape, ordered by request id."""
    parts = []
    for e in ENTITIES:
        ev = read_events(store, e, ledger_name)
        cols = [
            F.col("request_id").alias("arrival_seq"),
            F.lit(e.name).alias("topic"),
            F.lit(None).cast("timestamp").alias("arrived_at"),
        ]
        for field in INBOUND_SCHEMA.fields[3:]:
            if field.name == INBOUND_COLUMN[e.name]:
                cols.append(F.struct(*[F.col(f) for f in e.wire_fields]).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        parts.append(ev.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
