"""Physical plans: pruning and pushdown where expected, no shuffle of the archive, no Python."""

from townsquare.entities import MESSAGE, POST
from townsquare.operators import search
from townsquare.sources import tables
from townsquare.sources.store import TierStore


def plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dated_search_prunes_days_and_does_not_shuffle(spark, sf001, scratch):
    store = TierStore(spark, scratch)
    for e in (POST, MESSAGE):
        store.append_archive(e, tables.read_archive(spark, sf001, e))
    hits = search.search_mentions(store.read_archive(MESSAGE), store.read_archive(POST), "Pexar", "2026-02-01", "2026-03-01")
    text = plan(hits)
    assert "PartitionFilters: [isnotnull(event_date" in text and "event_date#" in text
    assert "GreaterThan(creation_time" in text and "LessThan(creation_time" in text
    assert "Exchange" not in text
    assert "Python" not in text
    assert "ReadSchema: struct<id:string,creation_time:timestamp,author:string,text:string>" in text


def test_lookup_broadcasts_the_requested_keys_not_the_archive(spark, sf001):
    from townsquare.plans.lookup_jobs import lookup_posts

    text = plan(lookup_posts(spark, sf001))
    assert "BroadcastHashJoin Inner BuildLeft" in text
    assert "Python" not in text
    # The archive appears in exactly one scan.
    assert text.count("archive_posts.parquet]") == 1


def test_replay_reads_the_log_a_few_times(spark, sf001):
    from townsquare.plans.replay_jobs import replay_request_log

    assert plan(replay_request_log(spark, sf001)).count("api_requests.parquet]") < 14


def test_serving_lookups_scans_each_archive_once(spark, sf001):
    from townsquare.plans.lookup_jobs import serve_lookups

    text = plan(serve_lookups(spark, sf001))
    for table in ("users", "posts", "messages", "likes", "locations"):
        assert text.count(f"archive_{table}.parquet]") == 1, table
    assert "Python" not in text
