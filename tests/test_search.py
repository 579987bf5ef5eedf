import pytest
from pyspark.sql import functions as F

from tests.helpers import collect, frame, ts
from townsquare.entities import MESSAGE, POST
from townsquare.operators import search
from townsquare.operators.archive import merge_tiers


@pytest.fixture(scope="module")
def posts(spark):
    # Made-up posts around the day bounds 2024-01-10 and 2024-01-20.
    return frame(
        spark,
        POST,
        [
            ("p1", ts("2024-01-10 00:00:00"), "a", "Adidas"),
            ("p2", ts("2024-01-10 00:00:00.001"), "a", "new ADIDAS shoes"),
            ("p3", ts("2024-01-19 23:59:59.999"), "a", "myadidasfan"),
            ("p4", ts("2024-01-20 00:00:00"), "a", "adidas adidas"),
            ("p5", ts("2024-01-15 12:00:00"), "a", "adi das company"),
            ("p6", ts("2024-01-15 12:00:00"), "a", None),
        ],
    )


@pytest.fixture(scope="module")
def no_messages(spark):
    return frame(spark, MESSAGE, [])


def ids(df):
    return sorted(r.id for r in df.collect())


def test_unbounded_search_is_case_blind_substring(posts, no_messages):
    assert ids(search.search_mentions(no_messages, posts, "adidas")) == ["p1", "p2", "p3", "p4"]


def test_after_is_strict(posts, no_messages):
    assert ids(search.search_mentions(no_messages, posts, "adidas", after="2024-01-10")) == ["p2", "p3", "p4"]


def test_before_excludes_the_end_day(posts, no_messages):
    assert ids(search.search_mentions(no_messages, posts, "adidas", before="2024-01-20")) == ["p1", "p2", "p3"]


def test_between_is_open(posts, no_messages):
    got = ids(search.search_mentions(no_messages, posts, "adidas", after="2024-01-10", before="2024-01-20"))
    assert got == ["p2", "p3"]


def test_between_is_intersection_of_after_and_before(posts, no_messages):
    after = set(ids(search.search_mentions(no_messages, posts, "ADIDAS", after="2024-01-10")))
    before = set(ids(search.search_mentions(no_messages, posts, "ADIDAS", before="2024-01-20")))
    between = set(ids(search.search_mentions(no_messages, posts, "ADIDAS", after="2024-01-10", before="2024-01-20")))
    assert between == after & before


def test_reversed_or_equal_days_give_nothing(posts, no_messages):
    assert ids(search.search_mentions(no_messages, posts, "adidas", after="2024-01-20", before="2024-01-10")) == []
    assert ids(search.search_mentions(no_messages, posts, "adidas", after="2024-01-15", before="2024-01-15")) == []


def test_short_brand_matches_inside_words(posts, no_messages):
    assert ids(search.search_mentions(no_messages, posts, "NY")) == ["p5"]


def test_wildcards_are_literal(posts, no_messages):
    assert ids(search.search_mentions(no_messages, posts, "a%")) == []
    assert ids(search.search_mentions(no_messages, posts, ".*")) == []


def test_bad_arguments_raise(posts, no_messages):
    with pytest.raises(ValueError):
        search.search_mentions(no_messages, posts, "a")
    with pytest.raises(ValueError):
        search.search_mentions(no_messages, posts, "adidas", after="2024-02-30")
    with pytest.raises(ValueError):
        search.search_mentions(no_messages, posts, "adidas", before="20240101")


def test_messages_keep_receiver_and_posts_get_null(spark, posts):
    messages = frame(spark, MESSAGE, [("m1", ts("2024-01-12 00:00:00"), "a", "b", "I love Adidas")])
    hits = search.search_mentions(messages, posts, "adidas").where(F.col("id").isin("m1", "p1")).collect()
    by_id = {r.id: r for r in hits}
    assert by_id["m1"].kind == "message" and by_id["m1"].receiver == "b"
    assert by_id["p1"].kind == "post" and by_id["p1"].receiver is None


def test_hit_counts_and_found(posts, no_messages):
    row = search.hit_counts(search.search_mentions(no_messages, posts, "adidas")).collect()
    assert [tuple(r) for r in row] == [(0, 4, True)]
    none = search.hit_counts(search.search_mentions(no_messages, posts, "zz")).collect()
    assert [tuple(r) for r in none] == [(0, 0, False)]


def test_search_response_renders_time(spark, no_messages):
    posts = frame(spark, POST, [("p", ts("2024-01-05 03:04:05.678"), "a", "Adidas")])
    rec = search.search_response(search.search_mentions(no_messages, posts, "adidas")).collect()[0]
    assert rec.messages == []
    assert rec.posts[0].creation_time == "Fri Jan 05 03:04:05 UTC 2024"


def test_many_brands_equals_one_search_per_brand(posts, no_messages):
    many = search.many_brands(no_messages, posts, ["adidas", "NY", "shoe"])
    for brand in ["adidas", "NY", "shoe"]:
        one = ids(search.search_mentions(no_messages, posts, brand))
        assert sorted(r.id for r in many.where(F.col("brand") == brand).collect()) == one


def test_fresh_search_prefers_archived_rows(spark, no_messages):
    archive = frame(spark, POST, [("x", ts("2024-01-01 00:00:00"), "a", "old text")])
    live = frame(
        spark,
        POST,
        [("x", ts("2024-01-02 00:00:00"), "a", "adidas clash"), ("y", ts("2024-01-02 00:00:00"), "a", "adidas new")],
    )
    merged = merge_tiers(archive, live, POST)
    assert ids(search.search_mentions(no_messages, merged, "adidas")) == ["y"]


def test_search_jobs_match_reference_sql(spark, sf001):
    from tests.helpers import duck, duck_rows
    from townsquare.plans import search_jobs as jobs

    con = duck(sf001)
    for job, sql in [
        (jobs.search_brand, jobs.SEARCH_BRAND_SQL),
        (jobs.search_brand_after, jobs.SEARCH_BRAND_AFTER_SQL),
        (jobs.search_brand_before, jobs.SEARCH_BRAND_BEFORE_SQL),
        (jobs.search_brand_between, jobs.SEARCH_BRAND_BETWEEN_SQL),
        (jobs.search_hit_counts, jobs.SEARCH_HIT_COUNTS_SQL),
        (jobs.search_brand_fresh, jobs.SEARCH_BRAND_FRESH_SQL),
        (jobs.search_many_brands, jobs.SEARCH_MANY_BRANDS_SQL),
    ]:
        assert collect(job(spark, sf001)) == duck_rows(con, sql), job.__name__
