from pyspark.sql import functions as F

from townsquare.entities import POST
from townsquare.plans import ingest as runs
from townsquare.plans import intake as intake_runs
from townsquare.sources import tables
from townsquare.sources.files import write_parquet
from townsquare.sources.store import TierStore
from townsquare.streaming import stream_jobs


def split_by(df, column, pieces, folder):
    """Write ``df`` as ``pieces`` files in ``column`` order, oldest first, like a topic's log."""
    bounds = df.approxQuantile(column, [i / pieces for i in range(1, pieces)], 0.0)
    lo = None
    for hi in bounds + [None]:
        part = df
        if lo is not None:
            part = part.where(F.col(column) > lo)
        if hi is not None:
            part = part.where(F.col(column) <= hi)
        write_parquet(part.coalesce(1), folder, mode="append")
        lo = hi


def test_stream_ingest_in_many_batches_equals_batch_ingest(spark, sf001, scratch):
    inbound = tables.read_inbound(spark, sf001)
    split_by(inbound, "arrival_seq", 4, f"{scratch}/topic/inbound_events")
    store = TierStore(spark, f"{scratch}/store", base=sf001)
    query = stream_jobs.start_ingest(store, f"{scratch}/topic/inbound_events", f"{scratch}/ckpt", max_files_per_trigger=1)
    query.awaitTermination()
    assert query.lastProgress is not None
    streamed = runs.read_status(store)
    batch_store = TierStore(spark, f"{scratch}/batch", base=sf001)
    batched = runs.ingest(batch_store, inbound)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batched.collect()))
    assert sorted(map(tuple, store.read_live(POST).collect())) == sorted(map(tuple, batch_store.read_live(POST).collect()))


def test_stream_resumes_from_its_checkpoint(spark, sf001, scratch):
    inbound = tables.read_inbound(spark, sf001)
    topic = f"{scratch}/topic/inbound_events"
    first = inbound.where(F.col("arrival_seq") < 60000)
    write_parquet(first.coalesce(1), topic, mode="append")
    store = TierStore(spark, f"{scratch}/store", base=sf001)
    stream_jobs.start_ingest(store, topic, f"{scratch}/ckpt").awaitTermination()
    write_parquet(inbound.where(F.col("arrival_seq") >= 60000).coalesce(1), topic, mode="append")
    stream_jobs.start_ingest(store, topic, f"{scratch}/ckpt").awaitTermination()
    streamed = runs.read_status(store)
    assert streamed.count() == inbound.count()
    assert streamed.select("arrival_seq").distinct().count() == inbound.count()
    batched = runs.ingest(TierStore(spark, f"{scratch}/batch", base=sf001), inbound)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batched.collect()))


def test_stream_intake_equals_batch_intake(spark, sf001, scratch):
    requests = tables.read_requests(spark, sf001)
    split_by(requests, "request_id", 3, f"{scratch}/log/api_requests")
    store = TierStore(spark, f"{scratch}/store")
    stream_jobs.start_intake(store, f"{scratch}/log/api_requests", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    streamed = intake_runs.read_status(store)
    batched = intake_runs.intake(TierStore(spark, f"{scratch}/batch"), requests)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batched.collect()))


def test_subscription_positions(spark, sf001, scratch):
    earliest = stream_jobs.event_stream_source(spark, sf001, "post", start="earliest", work=f"{scratch}/a")
    posts = tables.read_inbound(spark, sf001).where(F.col("topic") == "post").count()
    assert earliest.count() == posts
    assert earliest.columns == ["arrival_seq", "id", "creationTime", "author", "text"]
    latest = stream_jobs.event_stream_source(spark, sf001, "post", start="latest", work=f"{scratch}/b")
    assert latest.count() == 0
