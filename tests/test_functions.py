import datetime as dt

import pytest
from pyspark.sql import functions as F

from townsquare.functions import text, time, urls
from townsquare.functions.ids import name_based_uuid


def one(spark, column, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(column.alias("r")).first().r


@pytest.mark.parametrize(
    "query,name,expected",
    [
        ("q=a%20b+c%C3%A9", "q", "a b cé"),
        ("brand=Pine+Harbor&from=2026-01-01", "brand", "Pine Harbor"),
        ("x=1&q=%2B1", "q", "+1"),
        ("q=", "q", ""),
        ("qq=1", "q", None),
        ("q=1&q=2", "q", "1"),
        ("q=50%ZZ+off", "q", "50%ZZ off"),
        (None, "q", None),
    ],
)
def test_query_parameters(spark, query, name, expected):
    assert one(spark, urls.param(F.col("v"), name), query) == expected


def test_strip_controls_removes_tabs_newlines_and_nul(spark):
    assert one(spark, text.strip_controls(F.col("v")), "\t\n\x00 a b \r\x1f") == "a b"


def test_mentions_is_false_for_null(spark):
    assert one(spark, text.mentions(F.col("v"), "ab"), None) is False
    assert one(spark, text.mentions(F.col("v"), "AB"), "xaby") is True


def test_day_parsing():
    assert time.parse_day("2024-02-29") == dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)
    for bad in ("2026-02-30", "2026-2-3", "20260203", "2026-02-03T00:00", ""):
        with pytest.raises(ValueError):
            time.parse_day(bad)


def test_day_start_column(spark):
    assert one(spark, time.day_start(F.col("v")), "2026-02-28") == dt.datetime(2026, 2, 28)
    assert one(spark, time.day_start(F.col("v")), "2026-02-30") is None
    assert one(spark, time.day_start(F.col("v")), "2026-2-28") is None


def test_utc_date_at_midnight(spark):
    value = dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc)
    assert one(spark, time.utc_date(F.col("v")), value, "v timestamp") == dt.date(2026, 3, 1)


def test_name_based_ids_are_version_3(spark):
    df = spark.createDataFrame([(1,), (2,), (1,)], "n long")
    ids = [r.i for r in df.select(name_based_uuid(F.col("n")).alias("i")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    assert all(len(i) == 36 and i[14] == "3" and i[19] in "89ab" for i in ids)
