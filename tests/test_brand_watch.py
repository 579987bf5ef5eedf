"""The running brand counts: reference SQL, other batch sizes, a replayed batch, and ids that come again much later."""

import pytest

from tests.helpers import collect, duck, duck_rows
from tests.test_streaming import split_by
from townsquare.entities import INBOUND_COLUMN, INBOUND_SCHEMA
from townsquare.plans import ingest
from townsquare.sources import tables
from townsquare.sources.store import TierStore
from townsquare.streaming import brand_watch as watch


def test_counts_match_reference_sql(spark, sf001):
    assert collect(watch.brand_watch(spark, sf001)) == duck_rows(duck(sf001), watch.BRAND_WATCH_SQL)


def test_small_batches_with_a_stop_after_the_counts_are_committed(spark, sf001, scratch, monkeypatch):
    split_by(tables.read_inbound(spark, sf001), "arrival_seq", 3, f"{scratch}/inbound_events")
    store = TierStore(spark, f"{scratch}/store")
    run = lambda: watch.start_watch(store, f"{scratch}/inbound_events", f"{scratch}/watch", max_files_per_trigger=1).awaitTermination()
    real, commits = ingest.Ledger.commit, []

    def commit_and_stop(self, *args):
        real(self, *args)
        commits.append(1)
        if len(commits) == 2:
            raise RuntimeError("made-up stop")

    monkeypatch.setattr(ingest.Ledger, "commit", commit_and_stop)
    with pytest.raises(Exception, match="made-up stop"):
        run()
    run()
    assert len(commits) == 3
    assert collect(watch.mention_counts(store)) == duck_rows(duck(sf001), watch.BRAND_WATCH_SQL)


def arrival(seq, key, text, hour=0, topic="post"):
    """A made-up inbound row."""
    record = {"id": key, "creationTime": hour * watch.HOUR_MILLIS + 5, "author": "a", "text": text, "receiver": "b", "deleted": False}
    names = [f.name for f in INBOUND_SCHEMA[INBOUND_COLUMN[topic]].dataType.fields]
    return {f.name: None for f in INBOUND_SCHEMA.fields} | {"arrival_seq": seq, "topic": topic, INBOUND_COLUMN[topic]: {n: record[n] for n in names}}


def test_only_first_arrivals_count(spark, scratch):
    batches = [
        [arrival(2, "x", "Pexar pexar Velora"), arrival(1, "x", "none"), arrival(3, "y", "PEXAR", 9), arrival(4, "y", "pexar", 7, "message")],
        [arrival(5, "x", "Pexar"), arrival(6, "y", "Velora", 2), arrival(7, "z", "Pexarish velora", -20), arrival(8, "n", None)],
        [arrival(9, "z", "Ko"), arrival(10, "n", "Ko", 500_000)],
    ]
    store = TierStore(spark, f"{scratch}/store")
    for rows in batches:
        spark.createDataFrame(rows, INBOUND_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/inbound_events")
        watch.start_watch(store, f"{scratch}/inbound_events", f"{scratch}/watch").awaitTermination()
    found = {(r.brand, int(r.hour_start.timestamp() // 3600)): (r.posts, r.messages) for r in watch.mention_counts(store).collect()}
    assert found == {("Pexar", 9): (1, 0), ("Pexar", 7): (0, 1), ("Pexar", -20): (1, 0), ("Velora", -20): (1, 0), ("Ko", 500_000): (1, 0)}
