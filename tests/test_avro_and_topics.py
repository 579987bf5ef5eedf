import pytest
from pyspark.sql import functions as F

from tests.helpers import collect, frame, ts
from townsquare.entities import ENTITIES, MESSAGE, POST
from townsquare.sources import avro, tables, topics


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda e: e.name)
def test_export_then_import_gives_the_table_back(spark, sf001, scratch, entity):
    stored = tables.read_live(spark, sf001, entity)
    report = avro.export_stored(stored, entity, scratch)
    back = avro.import_stored(spark, scratch, entity)
    complete = stored.dropna(subset=entity.stored_columns)
    assert collect(back) == collect(complete)
    assert report == {"written": complete.count(), "left_out": stored.count() - complete.count()}


def test_wire_shape_of_an_export(spark, scratch):
    # Made-up messages, one with a null author.
    messages = frame(spark, MESSAGE, [("m", ts("2024-01-05 03:04:05.678"), "a", "r", "hi"), ("n", ts("2024-01-05 03:04:05"), None, "r", "x")])
    report = avro.export_stored(messages, MESSAGE, scratch)
    wire = avro.read_wire(spark, scratch, MESSAGE)
    assert wire.columns == ["id", "creationTime", "receiver", "author", "text", "deleted"]
    assert [tuple(r) for r in wire.collect()] == [("m", 1704423845678, "r", "a", "hi", False)]
    assert report == {"written": 1, "left_out": 1}


def test_sink_drops_records_that_do_not_fit(spark, sf001, scratch):
    inbound = tables.read_inbound(spark, sf001)
    report = topics.publish(topics.inbound_records(inbound, POST), POST, scratch)
    posts = inbound.where(F.col("topic") == "post").count()
    assert report == {"written": posts, "left_out": inbound.count() - posts}
    assert topics.read_topic(spark, scratch, POST).count() == posts


def test_streaming_publisher_writes_each_record_once(spark, sf001, scratch):
    from townsquare.entities import INBOUND_SCHEMA

    stream = topics.table_stream(spark, f"{sf001}/inbound_events", INBOUND_SCHEMA)
    query = topics.publish_stream(topics.inbound_records(stream, POST), POST, f"{scratch}/sink", f"{scratch}/ckpt")
    query.processAllAvailable()
    query.stop()
    posts = tables.read_inbound(spark, sf001).where(F.col("topic") == "post")
    got = topics.read_published(spark, f"{scratch}/sink", POST)
    assert collect(got) == collect(topics.inbound_records(posts, POST))
