"""Ingest against a plain Python model, on random arrival sequences split into random batches."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.test_ingest import NOW_MS, inbound_rows, wire
from tests.helpers import write_table
from townsquare.entities import INBOUND_SCHEMA, POST
from townsquare.plans import ingest as runs
from townsquare.sources import avro
from townsquare.sources.store import TierStore

KEYS = ["a", "b", "c", "A"]
VARIANTS = ["x", "y"]


def model(live: dict, arrivals):
    """Expected (stored, confirmed) per arrival: first arrival of an absent key is stored."""
    final = dict(live)
    stored = {}
    for seq, key, variant, _ in arrivals:
        if key not in final:
            final[key] = variant
            stored[seq] = True
    return {seq: (stored.get(seq, False), final[key] == variant) for seq, key, variant, _ in arrivals}


@settings(max_examples=6, deadline=None)
@given(
    live=st.dictionaries(st.sampled_from(KEYS), st.sampled_from(VARIANTS), max_size=3),
    events=st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(VARIANTS)), min_size=1, max_size=12),
    cut=st.integers(min_value=0, max_value=12),
)
def test_ingest_matches_the_model(spark, live, events, cut):
    from townsquare.sources import fs

    folder = fs.run_folder(spark, "property")
    arrivals = [(i + 1, key, variant, NOW_MS) for i, (key, variant) in enumerate(events)]
    live_wire = spark.createDataFrame([wire(POST, k, v) for k, v in live.items()], POST.wire)
    write_table(spark, f"{folder}/tables", "live_posts", avro.stored_from_wire(live_wire, POST))
    write_table(spark, f"{folder}/tables", "inbound_events", spark.createDataFrame(inbound_rows(POST, arrivals), INBOUND_SCHEMA))
    inbound = spark.read.schema(INBOUND_SCHEMA).parquet(f"{folder}/tables/inbound_events")

    store = TierStore(spark, f"{folder}/store", base=f"{folder}/tables")
    runs.ingest(store, inbound.where(inbound.arrival_seq <= cut))
    got = {r.arrival_seq: (r.stored, r.confirmed) for r in runs.ingest(store, inbound).collect()}
    assert got == model(live, arrivals)
    live_after = {r.id for r in store.read_live(POST).collect()}
    assert live_after == set(live) | {k for _, k, _, _ in arrivals}
