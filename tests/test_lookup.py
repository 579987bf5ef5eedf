import datetime as dt
from urllib.parse import unquote_plus

import duckdb
import pytest

from tests.helpers import collect, duck, duck_rows, frame, ts
from townsquare.entities import LIKE, POST, REQUEST_SCHEMA, USER
from townsquare.operators import lookup

T0 = ts("2024-01-01 00:00:00")
T1 = ts("2024-01-01 00:00:01")


def keys(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "lookup_key string")


@pytest.fixture(scope="module")
def tiers(spark):
    archive = frame(
        spark,
        POST,
        [
            ("a1", T0, "x", "archived a1", dt.date(2024, 1, 1)),
            ("b1", T0, "x", "archived b1", dt.date(2024, 1, 1)),
            ("e1", T0, "x", "archived e1", dt.date(2024, 1, 1)),
            ("E1", T0, "x", "archived E1", dt.date(2024, 1, 1)),
            ("f1", T0, "x", "archived f1", dt.date(2024, 1, 1)),
            ("F1", T0, "x", "archived F1", dt.date(2024, 1, 1)),
        ],
        archive=True,
    )
    live = frame(
        spark,
        POST,
        [("a1", T1, "x", "live a1"), ("c1", T1, "x", "live c1"), ("d1", T1, "x", "live d1"), ("e1", T1, "x", "live e1")],
    )
    return archive, live


def test_two_tier_rule(spark, tiers):
    archive, live = tiers
    got = {
        r.lookup_key: (r.tier, r.text)
        for r in lookup.tiered_lookup(keys(spark, "a1", "B1", "c1", "D1", "e1", "f1"), archive, live, POST).collect()
    }
    assert got == {
        "a1": ("archive", "archived a1"),
        "B1": ("archive", "archived b1"),
        "c1": ("live", "live c1"),
        "e1": ("live", "live e1"),
    }


def test_missing_archive_still_finds_live(spark, tiers):
    _, live = tiers
    empty = frame(spark, POST, [], archive=True)
    got = [(r.lookup_key, r.tier) for r in lookup.tiered_lookup(keys(spark, "c1"), empty, live, POST).collect()]
    assert got == [("c1", "live")]


def test_only_user_keys_are_trimmed(spark):
    # Made-up request log rows: lookups padded with spaces, tabs and newlines.
    requests = spark.createDataFrame(
        [
            (1, T0, "GET", "/api/user", "mail=%20a%40b.c%09", None),
            (2, T0, "GET", "/api/user", "mail=+a@b.c%0A", None),
            (3, T0, "GET", "/api/like/id", "q=%20k1", None),
            (4, T0, "GET", "/api/user", None, None),
        ],
        REQUEST_SCHEMA,
    )
    users = sorted(r.lookup_key for r in lookup.requested_keys(requests, USER).collect())
    likes = sorted(r.lookup_key for r in lookup.requested_keys(requests, LIKE).collect())
    assert users == ["a@b.c"]
    assert likes == [" k1"]


def test_lookup_jobs_match_reference_sql(spark, sf001):
    from townsquare.plans import lookup_jobs as jobs

    con = duck(sf001)
    for job, sql in [
        (jobs.lookup_users, jobs.LOOKUP_USERS_SQL),
        (jobs.lookup_posts, jobs.LOOKUP_POSTS_SQL),
        (jobs.lookup_messages, jobs.LOOKUP_MESSAGES_SQL),
        (jobs.lookup_likes, jobs.LOOKUP_LIKES_SQL),
        (jobs.lookup_locations, jobs.LOOKUP_LOCATIONS_SQL),
    ]:
        assert collect(job(spark, sf001)) == duck_rows(con, sql), job.__name__


def _params(query):
    out = {}
    for part in (query or "").split("&"):
        if "=" in part:
            k, v = part.split("=", 1)
            out.setdefault(k, unquote_plus(v))
    return out


def test_serve_lookups_matches_brute_force(spark, sf001):
    from townsquare.plans.lookup_jobs import serve_lookups

    con = duckdb.connect()
    paths = {"/api/user": ("user", "mail", "email"), "/api/post/id": ("post", "q", "id"),
             "/api/message/id": ("message", "q", "id"), "/api/like/id": ("like", "q", "id"),
             "/api/location/id": ("location", "q", "id")}
    plural = {"user": "users", "post": "posts", "message": "messages", "like": "likes", "location": "locations"}
    tiers = {}
    for name, (entity, _, key) in {p: v for p, v in paths.items()}.items():
        arch = [r[0] for r in con.execute(f"select {key} from '{sf001}/archive_{plural[entity]}.parquet'").fetchall()]
        live = {r[0] for r in con.execute(f"select {key} from '{sf001}/live_{plural[entity]}.parquet'").fetchall()}
        tiers[entity] = (arch, live)
    expected = {}
    for rid, path, query in con.execute(
        f"select request_id, path, query from '{sf001}/api_requests.parquet' where method = 'GET'"
    ).fetchall():
        if path not in paths:
            continue
        entity, param, _ = paths[path]
        value = _params(query).get(param)
        if value is not None and entity == "user":
            value = value.strip("".join(chr(c) for c in range(0x21)))
        arch, live = tiers[entity]
        found = None
        if value is not None:
            matches = [k for k in arch if k.lower() == value.lower()]
            if len(matches) == 1:
                found = ("archive", matches[0])
            elif value in live:
                found = ("live", value)
        expected[rid] = (entity, 200, *found) if found else (entity, 404, None, None)
    got = {r.request_id: (r.entity, r.status, r.tier, r.found_key) for r in serve_lookups(spark, sf001).collect()}
    assert got == expected
