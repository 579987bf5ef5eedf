"""Cases in which rows were once skipped or misjudged; all rows are made up for the tests."""

from pyspark.sql import functions as F

from townsquare.entities import INBOUND_SCHEMA
from townsquare.functions import json_body
from townsquare.functions.time import render_time
from townsquare.plans import ingest as runs
from townsquare.sources.store import TierStore


def posts(spark, *numbers):
    rows = [(n, "post", None, None, (f"p{n}", 1000, "a", "t"), None, None, None) for n in numbers]
    return spark.createDataFrame(rows, INBOUND_SCHEMA)


def test_late_lower_numbers_and_second_streams_are_ingested(spark, scratch):
    store = TierStore(spark, scratch)
    runs.ingest(store, posts(spark, 5))
    assert runs.ingest(store, posts(spark, 3, 5, 7)).where("stored").count() == 3
    for stream, number in (("one", 8), ("two", 9), ("two", 9)):
        runs.ingest_batch(store, posts(spark, number), 0, stream=stream)
    assert runs.read_status(store).where("stored").count() == 5


def test_only_whole_json_objects_are_accepted(spark):
    bodies = {
        '{"a":"x"}': True, ' {"a":"x"} \n': True, '{"a":"x"}}': False, '{"a":"x"} junk }': False,
        '{"a":"x"},{"a":"y"}': False, '{"a":"x"}],[{"a":"y"}': False, "[]": False, "": False,
    }
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = frame.select("body", json_body.is_object(F.col("body"), json_body.parse(F.col("body"), ["n"])).alias("ok")).collect()
    assert {r.body: r.ok for r in found} == bodies


def test_integers_of_any_length_are_kept_as_written(spark):
    frame = spark.createDataFrame([('{"n":99999999999999999999}',), ('{"n":7}',), ('{"n":7.0}',)], "body string")
    parsed = json_body.parse(F.col("body"), ["n"])
    found = frame.select(json_body.field_problem(parsed, "n", True).alias("p"), json_body.string_field(parsed, "n", True).alias("t")).collect()
    assert [(r.p, r.t) for r in found] == [(None, "99999999999999999999"), (None, "7"), ("wrong_type", None)]


def test_times_skipped_by_the_session_zone(spark):
    """02:30 UTC on that day is a wall-clock time that New York skips."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.range(1).select(render_time(F.timestamp_seconds(F.lit(1772937000)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "Sun Mar 08 02:30:00 UTC 2026"
