import datetime as dt
from urllib.parse import unquote_plus

import duckdb

from townsquare.plans.search_jobs import serve_searches


def _params(query):
    out = {}
    for part in (query or "").split("&"):
        if "=" in part:
            k, v = part.split("=", 1)
            out.setdefault(k, unquote_plus(v))
    return out


def _day(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return "bad"
    try:
        d = dt.date.fromisoformat(text)
    except ValueError:
        return "bad"
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def test_serve_searches_matches_brute_force(spark, sf001):
    con = duckdb.connect()
    rows = {
        kind: con.execute(f"select text, creation_time from '{sf001}/archive_{kind}s.parquet'").fetchall()
        for kind in ("message", "post")
    }
    expected = {}
    for rid, path, query in con.execute(
        f"select request_id, path, query from '{sf001}/api_requests.parquet' where method = 'GET' and path like '/api/search%'"
    ).fetchall():
        p = _params(query)
        brand = p.get("brand")
        lo = hi = None
        if path == "/api/search/date/from":
            lo = p.get("q")
        elif path == "/api/search/date/to":
            hi = p.get("q")
        elif path == "/api/search/date/any" and "from" in p and "to" in p:
            lo, hi = p["from"], p["to"]
        if brand is None or len(brand) < 2:
            expected[rid] = (403, None, None)
            continue
        lo_t = _day(lo) if lo is not None else None
        hi_t = _day(hi) if hi is not None else None
        if lo_t == "bad" or hi_t == "bad":
            expected[rid] = (400, None, None)
            continue
        counts = []
        for kind in ("message", "post"):
            n = 0
            for text, t in rows[kind]:
                if text is None or brand.lower() not in text.lower():
                    continue
                if lo_t is not None and not t > lo_t:
                    continue
                if hi_t is not None and not t < hi_t:
                    continue
                n += 1
            counts.append(n)
        expected[rid] = (200 if sum(counts) else 404, counts[0], counts[1])
    got = {r.request_id: (r.status, r.message_hits, r.post_hits) for r in serve_searches(spark, sf001).collect()}
    assert got == expected


def test_brands_with_odd_characters_are_found_literally(spark):
    from tests.helpers import frame, ts
    from townsquare.entities import MESSAGE, POST, REQUEST_SCHEMA
    from townsquare.operators.serve_search import serve_searches as answer

    t = ts("2026-03-02 00:00:00")
    texts = ["aaa", "AA 😀😀!", "x.*y", "", None, "a"]
    posts = frame(spark, POST, [(str(n), t, "a", text) for n, text in enumerate(texts)])
    messages = frame(spark, MESSAGE, [])
    queries = ["brand=aa", "brand=%F0%9F%98%80%F0%9F%98%80", "brand=.*", "brand=zz", "brand=a", "brand=aa&q=2026-03-02"]
    paths = ["/api/search"] * 5 + ["/api/search/date/from"]
    requests = spark.createDataFrame([(n, t, "GET", p, q, None) for n, (p, q) in enumerate(zip(paths, queries))], REQUEST_SCHEMA)
    got = {r.request_id: (r.status, r.post_hits) for r in answer(requests, messages, posts).collect()}
    assert got == {0: (200, 2), 1: (200, 1), 2: (200, 1), 3: (404, 0), 4: (403, None), 5: (404, 0)}


def test_no_text_is_compared_with_every_brand(spark, sf001):
    from tests.test_plans import plan

    text = plan(serve_searches(spark, sf001))
    assert "NestedLoop" not in text and "Cartesian" not in text
