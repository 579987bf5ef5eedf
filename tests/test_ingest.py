import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import ts, write_table
from townsquare.entities import ENTITIES, INBOUND_COLUMN, INBOUND_SCHEMA, MESSAGE, POST, USER, Entity
from townsquare.operators import ingest as ops
from townsquare.plans import ingest as runs
from townsquare.sources import avro
from townsquare.sources.store import TierStore

NOW_MS = 1_774_830_000_000
YEAR_MS = 365 * 86_400_000


def wire(entity: Entity, key: str, variant: str, created_ms: int = NOW_MS) -> dict:
    """A made-up wire record whose text fields all carry ``variant``."""
    out = {}
    for f in entity.wire.fields:
        if f.name == entity.wire_key:
            out[f.name] = key
        elif f.name == "creationTime":
            out[f.name] = created_ms
        elif isinstance(f.dataType, T.BooleanType):
            out[f.name] = True
        else:
            out[f.name] = f"{f.name}-{variant}"
    return out


def inbound_rows(entity: Entity, arrivals):
    rows = []
    for seq, key, variant, created in arrivals:
        row = {"arrival_seq": seq, "topic": entity.name, "arrived_at": ts("2026-03-30 00:00:00")}
        for e in ENTITIES:
            row[INBOUND_COLUMN[e.name]] = wire(entity, key, variant, created) if e is entity else None
        rows.append(row)
    return rows


# The fixture case: live holds (k0, old); six arrivals, the last a year older than the rest.
ARRIVALS = [
    (1, "k1", "first", NOW_MS),
    (2, "k1", "first", NOW_MS),
    (3, "k1", "other", NOW_MS),
    (4, "k0", "new", NOW_MS),
    (5, "k0", "old", NOW_MS),
    (6, "k2", "late", NOW_MS - YEAR_MS),
]
EXPECTED = {1: (True, True), 2: (False, True), 3: (False, False), 4: (False, False), 5: (False, True), 6: (True, True)}


def make_tables(spark, folder, entity):
    live_wire = spark.createDataFrame([wire(entity, "k0", "old")], entity.wire)
    write_table(spark, folder, f"live_{entity.plural}", avro.stored_from_wire(live_wire, entity))
    inbound = spark.createDataFrame(inbound_rows(entity, ARRIVALS), INBOUND_SCHEMA)
    write_table(spark, folder, "inbound_events", inbound)
    return spark.read.schema(INBOUND_SCHEMA).parquet(f"{folder}/inbound_events")


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda e: e.name)
def test_first_arrival_wins_and_confirms(spark, scratch, entity):
    inbound = make_tables(spark, f"{scratch}/tables", entity)
    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")
    status = {r.arrival_seq: (r.stored, r.confirmed) for r in runs.ingest(store, inbound).collect()}
    assert status == EXPECTED
    live = {r[entity.key] for r in store.read_live(entity).collect()}
    assert live == {"k0", "k1", "k2"}
    topics = {r.topic for r in runs.read_confirmations(store).collect()}
    assert topics == {entity.confirm_topic}


def test_batches_in_arrival_order_give_the_same_result(spark, scratch):
    entity = MESSAGE
    inbound = make_tables(spark, f"{scratch}/tables", entity)
    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")
    for upto in (2, 4, 6):
        runs.ingest(store, inbound.where(F.col("arrival_seq") <= upto))
    status = {r.arrival_seq: (r.stored, r.confirmed) for r in runs.ingest(store, inbound).collect()}
    assert status == EXPECTED
    assert store.read_live(entity).count() == 3


def test_rerun_stores_nothing_new(spark, scratch):
    entity = USER
    inbound = make_tables(spark, f"{scratch}/tables", entity)
    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")
    first = sorted(map(tuple, runs.ingest(store, inbound).collect()))
    again = sorted(map(tuple, runs.ingest(store, inbound).collect()))
    assert first == again
    assert store.read_live(entity).count() == 3


def test_deleted_messages_are_stored_like_any_other(spark, scratch):
    inbound = make_tables(spark, f"{scratch}/tables", MESSAGE)
    assert inbound.where(F.col("message_event.deleted")).count() == len(ARRIVALS)
    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")
    runs.ingest(store, inbound)
    assert store.read_live(MESSAGE).columns == MESSAGE.stored_columns


def test_rejects_reasons(spark):
    post = wire(ENTITIES[-1], "p", "x")
    rows = [
        {"arrival_seq": 1, "topic": "comment", "arrived_at": None},
        {"arrival_seq": 2, "topic": "post", "arrived_at": None},
        {"arrival_seq": 3, "topic": "post", "arrived_at": None, "post_event": dict(post, text=None)},
        {"arrival_seq": 4, "topic": "post", "arrived_at": None, "post_event": post, "like_event": wire(ENTITIES[2], "l", "x")},
        {"arrival_seq": 5, "topic": "post", "arrived_at": None, "post_event": post},
    ]
    for r in rows:
        for c in INBOUND_COLUMN.values():
            r.setdefault(c, None)
    inbound = spark.createDataFrame(rows, INBOUND_SCHEMA)
    got = {r.arrival_seq: r.reason for r in ops.rejects(inbound).collect()}
    assert got == {1: "unknown_topic", 2: "missing_record", 3: "null_field", 4: "ambiguous_record"}
    assert [r.arrival_seq for r in ops.decoded(inbound).where("reason IS NULL").collect()] == [5]


def test_replayed_micro_batch_changes_nothing(spark, scratch, monkeypatch):
    inbound = make_tables(spark, f"{scratch}/tables", MESSAGE)
    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")
    real_apply = runs.apply_run
    calls = []

    def fail_first(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped after the commit")  # a made-up failure for the test
        return real_apply(*args, **kwargs)

    monkeypatch.setattr(runs, "apply_run", fail_first)
    with pytest.raises(RuntimeError):
        runs.ingest_batch(store, inbound, 7)
    assert store.read_live(MESSAGE).count() == 1
    runs.ingest_batch(store, inbound, 7)
    runs.ingest_batch(store, inbound, 7)
    status = {r.arrival_seq: (r.stored, r.confirmed) for r in runs.read_status(store).collect()}
    assert status == EXPECTED
    assert store.read_live(MESSAGE).count() == 3


def test_archived_only_key_is_stored_again(spark, scratch):
    """Insert-if-absent consults the live tier only; the archive is not read."""
    from townsquare.functions.time import utc_date

    inbound = make_tables(spark, f"{scratch}/tables", POST)
    archived = avro.stored_from_wire(spark.createDataFrame([wire(POST, "k1", "archived")], POST.wire), POST)
    write_table(spark, f"{scratch}/tables", "archive_posts", archived.withColumn("event_date", utc_date(F.col("creation_time"))))
    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")
    status = {r.arrival_seq: r.stored for r in runs.ingest(store, inbound).collect()}
    assert status[1] is True
