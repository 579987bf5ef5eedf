"""Ingest runs against a tier store: insert-if-absent, verification, confirmations and rejects.

An ingest run processes the inbound rows the store has not processed yet, exactly once:

1. the **ledger** (``ingest_status/``) holds the committed runs; each records the largest
   ``arrival_seq`` it decided, and the next run reads only later rows, like a consumer's offset;
2. the pending rows are decided against a pinned snapshot of each live table, and the decisions
   (status, reject reason and stored columns of every row) are written once to a new run folder,
   which is then committed with a marker;
3. the committed rows to store are appended to the live tables (an anti join against live makes
   the append idempotent), the confirmed records are published on the store's confirmation topics,
   which all runs share, and the run is marked applied;
4. the run folder also holds the run's rejected rows (``rejects/``), committed with its status rows.

A run that stops anywhere is completed by the next one: committed-but-unapplied runs are applied
first, and uncommitted run folders are ignored. Processing the input in several arrival-ordered
pieces gives the same stored rows and status rows as processing it at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townsquare.entities import ENTITIES, Entity
from townsquare.operators import ingest as ops
from townsquare.operators.joins import restrict_to_keys
from townsquare.plans.parallel import run_all
from townsquare.sources import fs
from townsquare.sources.files import write_parquet
from townsquare.sources.store import TierStore

RUN_COMMITTED = "_RUN_COMMITTED"
BATCH_PREFIX = "batch-"
# Marker naming the largest arrival sequence a committed run decided (its offset).
OFFSET_PREFIX = "_OFFSET_"
RUN_APPLIED = "_RUN_APPLIED"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("stored", T.BooleanType(), True),
        T.StructField("confirmed", T.BooleanType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)


class Ledger:
    """Committed runs of one kind of processing under a store folder."""

    def __init__(self, store: TierStore, name: str):
        self.store = store
        self.spark = store.spark
        self.name = name
        self.folder = store.folder(name)

    def committed(self, run: str) -> bool:
        return fs.exists(self.spark, f"{run}/{RUN_COMMITTED}")

    def runs(self) -> list[str]:
        """Committed run folders, oldest first (for a micro-batch, its first committed attempt).

        Found with two glob listings of the commit markers rather than one check per folder.
        """
        def parent(marker: str) -> str:
            return marker.rstrip("/").rsplit("/", 1)[0]

        whole = [parent(m) for m in fs.glob(self.spark, f"{self.folder}/run-*/{RUN_COMMITTED}")]
        first_attempts: dict[str, str] = {}
        for m in fs.glob(self.spark, f"{self.folder}/{BATCH_PREFIX}*/*/{RUN_COMMITTED}"):
            attempt = parent(m)
            first_attempts.setdefault(parent(attempt), attempt)
        return sorted(whole + list(first_attempts.values()))

    def batch_folder(self, batch_id: int, stream: str = "") -> str:
        """Batches are numbered from 0 for each checkpoint, so the stream's own id is part of the name."""
        return f"{self.folder}/{BATCH_PREFIX}{batch_id:012d}" + (f"-{stream}" if stream else "")

    def without_decided(self, rows: DataFrame, part: str, schema: T.StructType, order: str) -> DataFrame:
        """The rows no committed run has decided yet.

        Rows past the largest decided order value go straight through; only those up to it, which
        may have arrived late or belong to topics left out before, are compared with the history.
        """
        offset = self.offset()
        if offset is None:
            return rows
        late = rows.where(F.col(order) <= F.lit(offset))
        if late.isEmpty():  # as usual; the history is then not read at all
            return rows
        late = late.join(self.read(part, schema).select(order), order, "left_anti")
        return rows.where(F.col(order) > F.lit(offset)).unionByName(late)

    def batch_runs_in(self, folder: str) -> list[str]:
        return sorted(c for c, directory in fs.children(self.spark, folder) if directory and self.committed(c))

    def batch_runs(self, batch_id: int, stream: str = "") -> list[str]:
        """Committed attempts of one micro-batch; only that batch's folder is listed."""
        return self.batch_runs_in(self.batch_folder(batch_id, stream))

    def new_batch_run(self, batch_id: int, stream: str = "") -> str:
        return f"{self.batch_folder(batch_id, stream)}/attempt-{uuid.uuid4().hex[:12]}"

    def unapplied(self) -> list[str]:
        applied = {m.rstrip("/").rsplit("/", 1)[0] for m in fs.glob(self.spark, f"{self.folder}/*/{RUN_APPLIED}")}
        applied |= {m.rstrip("/").rsplit("/", 1)[0] for m in fs.glob(self.spark, f"{self.folder}/*/*/{RUN_APPLIED}")}
        return [r for r in self.runs() if r not in applied]

    def new_run(self) -> str:
        # Run folders sort in creation order: a zero-padded count of existing entries, then a unique tag.
        n = len(fs.children(self.spark, self.folder))
        return f"{self.folder}/run-{n:08d}-{uuid.uuid4().hex[:8]}"

    def read(self, part: str, schema: T.StructType) -> DataFrame:
        paths = [f"{r}/{part}" for r in self.runs()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, run: str, offset: int | None = None) -> None:
        """Commit a run; ``offset`` (the largest order value it decided) is recorded beside it."""
        if offset is not None:
            fs.touch(self.spark, f"{run}/{OFFSET_PREFIX}{offset}")
        fs.touch(self.spark, f"{run}/{RUN_COMMITTED}")

    def offset(self) -> int | None:
        """The largest offset of the committed runs, or None before the first one."""
        committed = set(self.runs())
        values = [
            int(m.rsplit(OFFSET_PREFIX, 1)[1])
            for pattern in (f"{self.folder}/*/{OFFSET_PREFIX}*", f"{self.folder}/*/*/{OFFSET_PREFIX}*")
            for m in fs.glob(self.spark, pattern)
            if m.rstrip("/").rsplit("/", 1)[0] in committed
        ]
        return max(values) if values else None

    def mark_applied(self, run: str) -> None:
        fs.touch(self.spark, f"{run}/{RUN_APPLIED}")


def _stored_schema(entity: Entity, order: str) -> T.StructType:
    return T.StructType([T.StructField(order, T.LongType(), True)] + list(entity.stored.fields))


def _decided_schema() -> T.StructType:
    """Status columns, the reject reason, and every entity's stored columns (null where n/a)."""
    fields = list(STATUS_SCHEMA.fields) + [T.StructField("reason", T.StringType(), True)]
    seen = {f.name for f in fields}
    for e in ENTITIES:
        for f in e.stored.fields:
            if f.name not in seen:
                fields.append(f)
                seen.add(f.name)
    return T.StructType(fields)


DECIDED_SCHEMA = _decided_schema()


def read_decided(ledger: Ledger) -> DataFrame:
    """Every decided inbound row of the committed runs."""
    return ledger.read("decided", DECIDED_SCHEMA)


def read_status(store: TierStore, ledger_name: str = "ingest_status") -> DataFrame:
    """``(arrival_seq, topic, key, stored, confirmed, record)`` of every processed inbound row."""
    return read_decided(Ledger(store, ledger_name)).select(*STATUS_SCHEMA.fieldNames())


def _stored_in(decided: DataFrame, entity: Entity) -> DataFrame:
    return decided.where((F.col("topic") == entity.name) & F.col("stored")).select(
        "arrival_seq", *entity.stored_columns
    )


def apply_run(store: TierStore, ledger: Ledger, run: str, entities=ENTITIES) -> None:
    """Append a committed run's stored rows to the live tables, skipping keys live already holds, and publish its
    confirmations. Repeated after a stop it may publish some again; followers drop what has the same source and number."""
    decided = store.spark.read.schema(DECIDED_SCHEMA).parquet(f"{run}/decided")

    def append(e: Entity) -> None:
        rows = _stored_in(decided, e)
        live_keys = restrict_to_keys(store.read_live(e).select(e.key), rows, e.key)
        fresh = rows.join(live_keys, e.key, "left_anti")
        store.append_live(e, fresh.select(*e.stored_columns))

    confirmed = ops.confirmations(decided).withColumnRenamed("arrival_seq", "seq")
    publish = lambda: store.channels.publish(confirmed, ledger.name)
    run_all([publish, *[lambda e=e: append(e) for e in entities]])
    ledger.mark_applied(run)


def recover(store: TierStore, ledger: Ledger) -> None:
    """Finish every committed run whose rows were not yet appended to live."""
    for run in ledger.unapplied():
        apply_run(store, ledger, run)


def _write_run(store: TierStore, ledger: Ledger, run: str, pending: DataFrame, entities) -> None:
    """Decide ``pending`` against a pinned snapshot of live, write and commit the run, then apply it.

    The decisions are computed once and written as one table (``decided``: status, reject reason
    and the stored columns of each row); the rows to store, the confirmations and the rejects are then
    read from it.
    """
    spark = store.spark
    pinned = {e: store.live_files(e) for e in entities}
    status = ops.decide(pending, {e: store.read_live(e, pinned[e]) for e in entities})
    write_parquet(status.select(*DECIDED_SCHEMA.fieldNames()), f"{run}/decided", mode="errorifexists")
    decided = spark.read.schema(DECIDED_SCHEMA).parquet(f"{run}/decided")
    offset = decided.agg(F.max("arrival_seq")).first()[0]
    write_parquet(
        decided.where(F.col("reason").isNotNull()).select("arrival_seq", "topic", "reason"),
        f"{run}/rejects",
        mode="errorifexists",
    )
    ledger.commit(run, offset)
    apply_run(store, ledger, run, entities)


def ingest(
    store: TierStore, inbound: DataFrame, entities=ENTITIES, ledger_name: str = "ingest_status"
) -> DataFrame:
    """Ingest every inbound row the store has not processed yet; return the status of all of them.

    Output: one row per ``arrival_seq`` of ``inbound`` with ``topic``, ``key``, ``stored``,
    ``confirmed`` and the wire ``record`` as JSON.

    A whole table can be ingested again or in pieces, in any order: every committed run records the
    largest ``arrival_seq`` it decided, and only rows up to it are looked up in earlier decisions.
    """
    ledger = Ledger(store, ledger_name)
    recover(store, ledger)
    pending = ledger.without_decided(inbound, "decided", DECIDED_SCHEMA, "arrival_seq")
    _write_run(store, ledger, ledger.new_run(), pending, entities)
    return read_status(store, ledger_name).join(inbound.select("arrival_seq"), "arrival_seq", "left_semi")


def ingest_batch(
    store: TierStore, batch: DataFrame, batch_id: int, entities=ENTITIES, ledger_name: str = "ingest_status", stream: str = ""
) -> None:
    """Ingest one micro-batch of a stream exactly once; ``stream`` tells several streams into one store apart.

    A replayed batch finds its committed run and changes nothing. Rows that any other run has decided, of a
    batch job, another stream or an earlier checkpoint, aren't decided again.
    """
    ledger = Ledger(store, ledger_name)
    recover(store, ledger)
    if ledger.batch_runs(batch_id, stream):
        return
    pending = ledger.without_decided(batch, "decided", DECIDED_SCHEMA, "arrival_seq")
    _write_run(store, ledger, ledger.new_batch_run(batch_id, stream), pending, entities)


CONFIRMATION_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType(), True),
        T.StructField("record", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def read_confirmations(store: TierStore, ledger_name: str = "ingest_status") -> DataFrame:
    """``(arrival_seq, topic, record)`` of every record that the store's runs confirmed."""
    return ops.confirmations(read_decided(Ledger(store, ledger_name))).select("arrival_seq", "topic", "record")


def read_rejects(store: TierStore, ledger_name: str = "ingest_status") -> DataFrame:
    """``(arrival_seq, topic, reason)`` of every inbound row the store's runs quarantined."""
    return Ledger(store, ledger_name).read("rejects", REJECT_SCHEMA)


def store_over(spark: SparkSession, root: str, label: str) -> TierStore:
    """A new store in a run folder whose starting state is the tables under ``root`` (read only)."""
    return TierStore(spark, fs.run_folder(spark, label), base=root)


def stored_rows(store: TierStore, entity: Entity, ledger_name: str = "ingest_status") -> DataFrame:
    """Every row the committed ingest runs of a store decided to append to an entity's live table."""
    return _stored_in(read_decided(Ledger(store, ledger_name)), entity).select(*entity.stored_columns)


def live_status_flags(status: DataFrame) -> DataFrame:
    """The public status columns (without the wire record)."""
    return status.select("arrival_seq", "topic", "key", "stored", "confirmed")
