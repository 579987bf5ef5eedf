from tests.helpers import frame, ts
from townsquare.entities import ENTITIES, REQUEST_SCHEMA, USER
from townsquare.plans.replay_jobs import replay


def test_lookups_see_only_earlier_posts(spark):
    # Made-up request log: a user is looked up before and after registering.
    t = [ts(f"2026-03-30 10:00:0{i}") for i in range(6)]
    body = '{"firstName":"A","lastName":"B","email":"new@x.org","nickname":"n"}'
    requests = spark.createDataFrame(
        [
            (1, t[0], "GET", "/api/user", "mail=new%40x.org", None),
            (2, t[1], "POST", "/api/user", None, body),
            (3, t[2], "GET", "/api/user", "mail=+new@x.org%09", None),
            (4, t[3], "POST", "/api/user", None, body),
            (5, t[4], "GET", "/api/search", "brand=a", None),
            (6, t[5], "GET", "/api/unknown", None, None),
        ],
        REQUEST_SCHEMA,
    )
    live = {e: frame(spark, e, []) for e in ENTITIES}
    archive = {e: frame(spark, e, [], archive=True) for e in ENTITIES}
    live[USER] = frame(spark, USER, [("old@x.org", t[0], "O", "P", "o", True)])
    got = {r.request_id: (r.action, r.status, r.tier, r.stored) for r in replay(requests, live, archive).collect()}
    assert got == {
        1: ("lookup", 404, None, None),
        2: ("intake", 201, None, True),
        3: ("lookup", 200, "live", None),
        4: ("intake", 201, None, False),
        5: ("search", 403, None, None),
        6: ("unknown", 404, None, None),
    }
