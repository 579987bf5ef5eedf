"""Requests, events, live tables and confirmations joined by lasting topics, with stops and restarts in between."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect, duck, duck_rows
from tests.test_streaming import split_by
from townsquare.entities import ENTITIES
from townsquare.plans import ingest as runs
from townsquare.sources import tables
from townsquare.sources.channels import Channels
from townsquare.sources.store import TierStore
from townsquare.streaming import stream_jobs as jobs


def live(store):
    return {e.name: collect(store.read_live(e)) for e in ENTITIES}


@pytest.fixture(scope="module")
def outcomes(spark, sf001):
    return collect(jobs.stream_requests_to_live(spark, sf001))


def test_outcomes_match_reference_sql(sf001, outcomes):
    assert outcomes == duck_rows(duck(sf001), jobs.STREAM_REQUESTS_TO_LIVE_SQL)


@pytest.mark.parametrize("connector", ["json", "orc"])
def test_both_parts_stopped_and_restarted_at_different_points(spark, sf001, scratch, outcomes, connector):
    store = TierStore(spark, f"{scratch}/store", base=sf001, channels=Channels(connector, {"path": f"{scratch}/topics"}))
    requests = tables.read_requests(spark, sf001)
    middle = requests.approxQuantile("request_id", [0.3, 0.7], 0.0)
    steps = [requests.where(F.col("request_id") <= middle[0]), requests.where(F.col("request_id").between(middle[0] + 1, middle[1])), requests.where(F.col("request_id") > middle[1])]
    log = f"{scratch}/log/api_requests"
    for number, step in enumerate(steps):
        step.coalesce(1).write.mode("append").parquet(log)
        jobs.start_intake(store, log, f"{scratch}/intake").awaitTermination()
        if number != 1:  # the second part is stopped for a while
            jobs.start_topic_ingest(store, f"{scratch}/ingest").awaitTermination()
    # New checkpoints: everything is read again, and nothing changes.
    before = live(store)
    jobs.start_intake(store, log, f"{scratch}/intake-again").awaitTermination()
    jobs.start_topic_ingest(store, f"{scratch}/ingest-again").awaitTermination()
    assert collect(jobs.request_outcomes(store)) == outcomes
    assert live(store) == before


def test_events_published_twice_are_stored_once(spark, sf001, scratch, outcomes, monkeypatch):
    """Intake stops after it published a batch's events, before it notes that it did."""
    store = TierStore(spark, scratch, base=sf001)
    real = runs.Ledger.mark_applied
    monkeypatch.setattr(runs.Ledger, "mark_applied", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up stop")))
    with pytest.raises(Exception, match="made-up stop"):
        jobs.start_intake(store, f"{sf001}/api_requests", f"{scratch}/intake").awaitTermination()
    monkeypatch.setattr(runs.Ledger, "mark_applied", real)
    jobs.start_intake(store, f"{sf001}/api_requests", f"{scratch}/intake").awaitTermination()
    published = spark.read.parquet(f"{scratch}/topics")
    assert published.count() == 2 * published.distinct().count() > 0
    jobs.start_topic_ingest(store, f"{scratch}/ingest").awaitTermination()
    assert collect(jobs.request_outcomes(store)) == outcomes


def test_stream_then_batch_then_another_stream_decide_each_row_once(spark, sf001, scratch):
    inbound, store = tables.read_inbound(spark, sf001), TierStore(spark, f"{scratch}/store", base=sf001)
    split_by(inbound.where(F.col("arrival_seq") % 3 != 0), "arrival_seq", 2, f"{scratch}/first/inbound_events")
    jobs.start_ingest(store, f"{scratch}/first/inbound_events", f"{scratch}/a", 1).awaitTermination()
    runs.ingest(store, inbound.where(F.col("arrival_seq") % 2 == 0))
    jobs.start_ingest(store, f"{sf001}/inbound_events", f"{scratch}/b").awaitTermination()
    jobs.start_subscriber(store.channels, spark, f"{scratch}/notes", f"{scratch}/c").awaitTermination()
    status = runs.read_status(store)
    assert sorted(r.arrival_seq for r in status.collect()) == sorted(r.arrival_seq for r in inbound.collect())
    confirmed = status.where("confirmed").count()
    assert runs.read_confirmations(store).count() == confirmed
    assert jobs.confirmed_records(spark, f"{scratch}/notes").agg(F.sum("confirmations")).first()[0] == confirmed
