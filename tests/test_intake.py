import pytest

from tests.helpers import ts
from townsquare.entities import ENTITIES, LIKE, POST, REQUEST_SCHEMA, USER
from townsquare.operators import intake
from townsquare.plans import intake as runs
from townsquare.sources.store import TierStore

T0 = ts("2026-03-30 10:00:00.123")

# Made-up POST bodies covering each way a request can fail.
BODIES = [
    (1, "/api/post", '{"author":"a","text":"","extra":1}', "accepted", None, None),
    (2, "/api/post", '{"author":"a"}', "rejected", "missing_field", "text"),
    (3, "/api/post", '{"author":"a","text":null}', "rejected", "null_field", "text"),
    (4, "/api/post", '{"author":5,"text":"t"}', "rejected", "wrong_type", "author"),
    (5, "/api/post", "{bad", "rejected", "malformed", None),
    (6, "/api/like", '{"author":"a","postId":7}', "accepted", None, None),
    (7, "/api/like", '{"author":"a","postId":"post-7"}', "accepted", None, None),
    (8, "/api/like", '{"author":"a","postId":7.5}', "rejected", "wrong_type", "postId"),
    (9, "/api/post", "", "rejected", "malformed", None),
    (10, "/api/post", None, "rejected", "malformed", None),
    (11, "/api/post", '{"author":"a","text":"t"} trailing', "rejected", "malformed", None),
    (12, "/api/post", '["author","text"]', "rejected", "malformed", None),
    (13, "/api/user", ' {"firstName":"\\u00c9va","lastName":" L ","email":" E@x.org","nickname":"n"}\n', "accepted", None, None),
    (14, "/api/message", '{"receiver":"r","author":"a"}', "rejected", "missing_field", "text"),
    (16, "/api/post", '{"author":5,"author":"last","text":"t","x":{"q":1,"q":2}}', "accepted", None, None),
    (17, "/api/like", '{"author":"a","postId":1234567890123456789.0}', "rejected", "wrong_type", "postId"),
    (18, "/api/like", '{"author":"a","postId":' + "9" * 50 + "}", "accepted", None, None),
    (19, "/api/like", '{"author":"a","postId":1e3}', "rejected", "wrong_type", "postId"),
    (20, "/api/post", '{"author":{"q":1,"q":2},"text":"t"}', "rejected", "wrong_type", "author"),
    (21, "/api/post", "{'author':'a','text':'t'}", "rejected", "malformed", None),
    (22, "/api/post", '{"author":NaN,"text":"t"}', "rejected", "malformed", None),
    (23, "/api/post", '{"author":"a","text":"t"}}', "rejected", "malformed", None),
    (24, "/api/post", '{"author":"a","text":"t"}],[{"author":"a","text":"t"}', "rejected", "malformed", None),
    (25, "/api/post", '{"Author":"a","text":"t"}', "rejected", "missing_field", "author"),
    (15, "/api/location", '{"author":"a","city":1,"country":null}', "rejected", "wrong_type", "city"),
]


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(rid, T0, "POST", path, None, body) for rid, path, body, *_ in BODIES]
    rows.append((99, T0, "GET", "/api/post/id", "q=x", None))
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_status_reason_and_field(requests):
    got = {r.request_id: (r.status, r.reason, r.field) for r in intake.classify(requests).collect()}
    assert got == {rid: (status, reason, field) for rid, _, _, status, reason, field in BODIES}


def test_accepted_events(requests):
    classified = intake.classify(requests)
    likes = {r.request_id: r for r in intake.events(classified, LIKE).collect()}
    assert likes[6].postId == "7" and likes[7].postId == "post-7" and likes[18].postId == "9" * 50
    assert likes[6].creationTime == int(T0.timestamp() * 1000)
    users = intake.events(classified, USER).collect()
    assert [(u.firstName, u.lastName, u.email, u.verified) for u in users] == [("Éva", " L ", " E@x.org", True)]
    posts = intake.events(classified, POST).collect()
    assert [(p.request_id, p.author, p.text) for p in posts] == [(1, "a", ""), (16, "last", "t")]


def test_every_post_is_accepted_or_rejected_once(requests):
    classified = intake.classify(requests)
    accepted = set()
    for e in ENTITIES:
        accepted |= {r.request_id for r in intake.events(classified, e).collect()}
    rejected = {r.request_id for r in intake.reject_rows(classified).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == {rid for rid, *_ in BODIES}


def test_ids_are_new_unique_and_stable(spark, scratch, requests):
    store = TierStore(spark, scratch)
    runs.intake(store, requests)
    first = {r.request_id: r.id for r in runs.read_events(store, LIKE).collect()}
    again = {r.request_id: r.id for r in intake.events(intake.classify(requests), LIKE).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
    assert all(i[14] == "3" for i in first.values())


def test_rerun_writes_no_duplicates(spark, scratch, requests):
    store = TierStore(spark, scratch)
    runs.intake(store, requests)
    runs.intake(store, requests)
    assert runs.read_events(store, LIKE).count() == 3
    assert runs.read_rejects(store).count() == sum(1 for b in BODIES if b[3] == "rejected")


def test_intake_matches_plain_json_parsing(spark, sf001):
    import json

    import duckdb

    from townsquare.plans.intake_jobs import intake_requests

    fields = {
        "/api/user": ["firstName", "lastName", "email", "nickname"],
        "/api/post": ["author", "text"],
        "/api/message": ["receiver", "author", "text"],
        "/api/like": ["author", "postId"],
        "/api/location": ["author", "city", "country"],
    }
    expected = {}
    for rid, path, body in duckdb.connect().execute(
        f"select request_id, path, body from '{sf001}/api_requests.parquet' where method = 'POST'"
    ).fetchall():
        try:
            obj = json.loads(body)
            assert isinstance(obj, dict)
        except Exception:
            expected[rid] = ("rejected", "malformed")
            continue
        reason = None
        for f in fields[path]:
            v = obj.get(f, KeyError)
            if v is KeyError:
                reason = "missing_field"
            elif v is None:
                reason = "null_field"
            elif not (isinstance(v, str) or (f == "postId" and type(v) is int)):
                reason = "wrong_type"
            if reason:
                break
        expected[rid] = ("rejected", reason) if reason else ("accepted", None)
    got = {r.request_id: (r.status, r.reason) for r in intake_requests(spark, sf001).collect()}
    assert got == expected


def test_request_to_live_stores_each_new_event(spark, sf001):
    from townsquare.plans.intake_jobs import intake_requests, request_to_live

    out = request_to_live(spark, sf001).collect()
    accepted = intake_requests(spark, sf001).where("status = 'accepted'").count()
    assert len(out) == accepted
    assert all(r.stored for r in out if r.topic != "user")
