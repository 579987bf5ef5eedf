"""Reports over both tiers against reference SQL and plain versions, also after a rollover."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect, duck, duck_rows, frame, rows, ts, write_table
from townsquare.entities import ENTITIES, LIKE, LOCATION, MESSAGE, POST, USER
from townsquare.operators import brand_words, inbox, influence
from townsquare.plans import insight_jobs as jobs
from townsquare.plans import rollover
from townsquare.sources.store import TierStore

T = [ts(f"2024-01-0{d} 00:00:00") for d in range(1, 9)]
REPORTS = ["broken_references", "brand_report", "user_profiles", "inbox"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_reference_sql(spark, sf001, name):
    assert collect(getattr(jobs, name)(spark, sf001)) == duck_rows(duck(sf001), getattr(jobs, f"{name.upper()}_SQL"))


def rounded(values):
    """Rows with scores to nine digits: sums in another order differ in the last bits."""
    return rows(tuple(float(f"{x:.9g}") if isinstance(x, float) else x for x in row) for row in values)


def test_brand_words_match_reference_sql(spark, sf001):
    found = rounded(collect(jobs.brand_words(spark, sf001)))
    assert len(found) > 100 and found == rounded(duck_rows(duck(sf001), jobs.BRAND_WORDS_SQL))


def test_words_of_made_up_texts(spark):
    texts = ["Pine Harbor pier pier", "PINE HARBOR pier2 é", "pine tree", "ko pier", None, "", "tree tree", "kobold tree"]
    counts = brand_words.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), ["Pine Harbor", "Ko"]).persist()
    assert {r.word: (r.texts, r.mentions) for r in counts.collect()}["pier"] == (2, [1, 1])
    found = {(r.brand, r.word): (r.mentions, r.texts, round(r.score, 6)) for r in brand_words.characteristic_words(counts, ["Pine Harbor", "Ko"], 3).collect()}
    # Of 7 texts, 2 mention the harbour; "pier2" and its accented neighbour are only in one of them.
    once = round(2 * (math.log(7 / 2) + math.log(7 / 12) + 5 * math.log(7 / 6)), 6)
    assert found["Pine Harbor", "pier2"] == found["Pine Harbor", "é"] == (1, 1, once)
    assert {word for brand, word in found if brand == "Ko"} == {"pier", "tree"}


@pytest.fixture()
def small(spark, scratch):
    """Made-up records with nulls, case twins, ties in time and references to nothing; some live rows are archived too."""
    rows = {
        USER: [(e, T[0], "f", "l", "n", True) for e in ("a@x", "b@x", "B@x", "idle@x")],
        POST: [("p1", T[0], "a@x", "Pexar and VELORA"), ("p2", T[7], "a@x", "pexar"), ("P2", T[7], "A@x", None), ("p3", T[1], None, "Ko"), ("p4", T[1], "b@X", "")],
        MESSAGE: [("m1", T[6], "a@x", "a@x", "a pexarish text"), ("m2", T[7], "b@x", None, "mivo"), ("m3", T[0], " a@x", "zz", "mivo")],
        LIKE: [("l1", T[2], "b@x", "p1"), ("l2", T[3], "b@x", "p1"), ("l3", T[3], "a@x", "p1"), ("l4", T[3], "a@x", "P1"), ("l5", T[3], None, None), ("l6", T[3], "a@x", "p3")],
        LOCATION: [("o1", T[4], "a@x", "old", "c"), ("o2", T[5], "a@x", "tie", "c"), ("o3", T[5], "a@x", "tie wins", None), ("o4", T[5], "nobody", "c", "c")],
    }
    folder = f"{scratch}/tables"
    for e, table in rows.items():
        archived = frame(spark, e, table[::2])
        write_table(spark, folder, f"archive_{e.plural}", archived.selectExpr("*", "CAST(creation_time AS DATE) AS event_date"))
        write_table(spark, folder, f"live_{e.plural}", frame(spark, e, table[1:]))
    return folder


def test_small_reports_before_and_after_a_rollover(spark, small, scratch):
    def reports(root):
        return {name: collect(getattr(jobs, name)(spark, root)) for name in REPORTS}

    before = reports(small)
    broken = {(r[1], r[2]): r[3:] for r in before["broken_references"]}
    assert broken["P2", "author"] == ("A@x", "case", "a@x") and broken["p4", "author"] == ("b@X", "case", None)
    assert broken["p3", "author"] == (None, "missing", None) and broken["m3", "author"] == (" a@x", "unknown", None)
    assert broken["l4", "post_id"] == ("P1", "case", "p1") and broken["m2", "receiver"] == (None, "missing", None)
    assert len(broken) == len(before["broken_references"]) == 10
    profiles = {r[0]: r[1:] for r in before["user_profiles"]}
    assert profiles["a@x"] == (2, 1, 1, 3, 3, T[7].timestamp(), "tie wins", None)
    assert profiles["idle@x"] == (0, 0, 0, 0, 0, None, None, None)
    report = {r[:2]: r[2:] for r in before["brand_report"]}
    assert report["Pexar", "2024-01-01"] == (1, 1, 1, 3) and report["Pexar", "2024-01-08"] == (1, 0, 1, 0)
    assert report["Ko", "2024-01-01"] == (1, 0, 0, 1)

    # A message to oneself and one without a receiver are in no inbox.
    assert before["inbox"] == [(" a@x", "zz", 1, 0, 0, "m3", T[0].timestamp(), " a@x", "mivo"), ("zz", " a@x", 0, 1, 1, "m3", T[0].timestamp(), " a@x", "mivo")]

    store = TierStore(spark, f"{scratch}/store", base=small)
    rollover.rollover_all(store)
    for e in ENTITIES:
        write_table(spark, f"{scratch}/after", f"archive_{e.plural}", store.read_archive(e))
        write_table(spark, f"{scratch}/after", f"live_{e.plural}", store.read_live(e))
    assert reports(f"{scratch}/after") == before


def test_inbox_of_a_long_conversation(spark):
    """Made-up messages: ties in time are settled by id, and only what follows the latest answer is unanswered."""
    sent = [("a", T[0], "b", "a", "1"), ("b", T[1], "a", "b", "2"), ("c", T[1], "b", "a", "3"), ("d", T[2], "b", "a", None), ("e", T[0], "c", "a", "x")]
    messages = frame(spark, MESSAGE, []).unionByName(spark.createDataFrame(sent, "id string, creation_time timestamp, author string, receiver string, text string"))
    found = {(r.email, r.partner): tuple(r)[2:6] + (r.last_text,) for r in inbox.inbox(messages).collect()}
    assert found == {("a", "b"): (1, 3, 2, "d", None), ("b", "a"): (3, 1, 0, "d", None), ("a", "c"): (0, 1, 1, "e", "x"), ("c", "a"): (1, 0, 0, "e", "x")}


def dense(emails, links):
    """PageRank by solving the linear equations, with fans."""
    place, n = {email: i for i, email in enumerate(emails)}, len(emails)
    weight = np.zeros((n, n))
    for a, b, w in links:
        weight[place[b], place[a]] = w
    out = weight.sum(0)
    passed = np.where(out > 0, weight / np.where(out > 0, out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {email: (int((weight[i] > 0).sum()), ranks[i]) for email, i in place.items()}


def check_ranks(found, expected):
    assert {r.email: r.fans for r in found} == {email: fans for email, (fans, _) in expected.items()}
    assert abs(sum(r.influence for r in found) - 1) < 1e-9
    assert max(abs(r.influence / expected[r.email][1] - 1) for r in found) < 1e-3


def test_influence_matches_a_dense_solution(spark, sf001):
    stored = jobs.everything(spark, sf001, (USER, POST, LIKE))
    links = influence.links(stored[USER], stored[POST], stored[LIKE]).collect()
    assert links and all(a != b for a, b, _ in links)
    check_ranks(jobs.influence_rank(spark, sf001).collect(), dense([r.email for r in stored[USER].collect()], links))


def test_influence_takes_few_steps(spark, sf001, monkeypatch):
    """The rest of the series is estimated, so the terms needn't vanish first."""
    steps, step = [], influence.step
    monkeypatch.setattr(influence, "step", lambda *args: steps.append(1) or step(*args))
    found = jobs.influence_rank(spark, sf001)
    assert len(steps) <= 30 and abs(found.agg(F.sum("influence")).first()[0] - 1) < 1e-9


def test_influence_of_rings_strangers_and_nobody(spark):
    """Made-up users: two who like only each other, which converges slowest, one they never meet, and one who is a dead end."""
    users = frame(spark, USER, [(e, T[0], "f", "l", "n", True) for e in "abcd"])
    posts = frame(spark, POST, [(f"p{a}", T[0], a, "x") for a in "abd"] + [("px", T[0], "stranger", "x"), ("pn", T[0], None, "x")])
    liked = [("a", "pb"), ("b", "pa"), ("b", "pa"), ("b", "pd"), ("a", "pa"), ("a", "px"), ("stranger", "pa"), (None, "pa"), ("a", "pn"), ("a", None), ("a", "PB")]
    likes = frame(spark, LIKE, [(f"l{n}", T[0], a, p) for n, (a, p) in enumerate(liked)])
    found = influence.influence(users, posts, likes).collect()
    check_ranks(found, dense("abcd", [("a", "b", 1), ("b", "a", 2), ("b", "d", 1)]))
    nothing = influence.influence(users, posts, likes.limit(0)).collect()
    assert {(r.fans, r.influence) for r in nothing} == {(0, 0.25)}
    assert influence.influence(users.limit(0), posts, likes).count() == 0
