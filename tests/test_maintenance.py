"""Compaction and erasure, stopped at every step and run again."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect, duck, duck_rows, frame, ts, write_table
from townsquare.entities import ENTITIES, LIKE, LOCATION, MESSAGE, POST, USER
from townsquare.plans import compaction, erasure, rollover
from townsquare.sources import fs, tables, versions
from townsquare.sources.files import session_conf
from townsquare.sources.store import TierStore

STEPS = [("write_parquet", versions), ("move", fs), ("write_new", fs)]
T0, T1 = ts("2024-01-01 05:00:00"), ts("2024-01-02 06:00:00")


def stop_at(monkeypatch, name, module, call):
    """Makes a function fail at its nth call, as if the job were stopped there."""
    real, calls = getattr(module, name), []

    def maybe(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("made-up stop")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, maybe)


def archive_of(store):
    return collect(store.read_archive(POST))


@pytest.fixture()
def hourly(spark, scratch):
    """An archive of two days: three small files on the first, one on the second, with made-up posts."""
    store = TierStore(spark, scratch)
    for n, when in enumerate([T0, T0, T0, T1]):
        store.append_archive(POST, frame(spark, POST, [(f"id{n}", when, "a", None), (f"ID{n}", when, None, "text")]))
    return store


def test_compaction_merges_only_days_with_several_files(hourly):
    rows, versions_of = archive_of(hourly), lambda: versions.current(hourly.spark, hourly.archive_location(POST))
    found = {str(r.event_date): tuple(r)[1:] for r in compaction.compact(hourly, POST).collect()}
    assert found == {"2024-01-01": (6, 3, 1), "2024-01-02": (2, 1, 1)}
    assert archive_of(hourly) == rows == collect(tables.read_archive(hourly.spark, hourly.root, POST))
    assert len(versions.retired_files(hourly.spark, hourly.archive_location(POST))) == 3
    first = versions_of()
    assert {tuple(r)[2:] for r in compaction.compact(hourly, POST).collect()} == {(1, 1)} and versions_of() == first


def test_a_large_day_gets_several_files(hourly):
    size = compaction.day_files(hourly, POST).agg(F.max("file_size")).first()[0]
    # Partitions as small as these would otherwise be put together again.
    with session_conf(hourly.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        found = {str(r.event_date): tuple(r)[1:] for r in compaction.compact(hourly, POST, int(size * 1.6)).collect()}
    assert found["2024-01-01"] == (6, 3, 2)


def test_replaced_files_are_not_opened(hourly):
    compaction.compact(hourly, POST)
    rows = hourly.read_archive(POST)
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    assert sum(leaves.apply(n).metrics().get("numFiles").get().value() for n in range(leaves.size())) == 2


@pytest.mark.parametrize("name, module", STEPS)
def test_compaction_stopped_and_run_again(spark, hourly, monkeypatch, name, module):
    rows = archive_of(hourly)
    with monkeypatch.context() as patch:
        stop_at(patch, name, module, 1)
        with pytest.raises(RuntimeError, match="made-up stop"):
            compaction.compact(hourly, POST)
    assert archive_of(hourly) == rows == collect(tables.read_archive(spark, hourly.root, POST))
    late = frame(spark, POST, [("late", T0, "a", "b")])
    real = fs.write_new
    monkeypatch.setattr(fs, "write_new", lambda *args: (hourly.append_archive(POST, late), real(*args)))
    assert {r.files_after for r in compaction.compact(hourly, POST).collect()} == {1, 2}  # one more for the late row
    assert len(archive_of(hourly)) == len(rows) + 1


GONE, STAYS = "gone@example.org", "stays@example.org"


@pytest.fixture()
def two_users(spark, scratch):
    """Made-up rows of two users in both tiers; the first user's post in one tier is liked in the other."""
    rows = {
        USER: [(e, T0, "f", "l", "n", True) for e in (GONE, STAYS, GONE.upper())],
        POST: [("p1", T0, GONE, "x"), ("p2", T0, STAYS, "x"), ("p3", T0, None, None)],
        MESSAGE: [("m1", T0, GONE, STAYS, "x"), ("m2", T0, STAYS, GONE, "x"), ("m3", T0, GONE, GONE, "x"), ("m4", T0, STAYS, STAYS, "x")],
        LIKE: [("l1", T0, GONE, "p2"), ("l2", T0, STAYS, "{other}p1"), ("l3", T0, STAYS, "p2"), ("l4", T0, STAYS, None), ("l5", T0, GONE, "{other}p1")],
        LOCATION: [("o1", T0, GONE, "c", "c"), ("o2", T0, STAYS, "c", "c")],
    }
    for tier, other in (("archive", "live"), ("live", "archive")):
        for e, table in rows.items():
            named = [(r[0] if e is USER else tier + r[0], *(v.format(other=other) if isinstance(v, str) else v for v in r[1:])) for r in table]
            df = frame(spark, e, named)
            write_table(spark, f"{scratch}/tables", f"{tier}_{e.plural}", df.withColumn("event_date", F.to_date("creation_time")) if tier == "archive" else df)
    return TierStore(spark, f"{scratch}/store", base=f"{scratch}/tables")


REMOVED = {"user": 1, "post": 1, "message": 3, "like": 3, "location": 1}


def contents(store):
    return {(e.name, tier): {r[e.key] for r in store.read(tier, e).collect()} for e in ENTITIES for tier in erasure.TIERS}


def test_erasure_removes_everything_once(spark, two_users):
    before = contents(two_users)
    counts = {(r.entity, r.tier): (r.removed, r.remaining) for r in erasure.erase(two_users, [GONE]).collect()}
    assert counts == {key: (REMOVED[key[0]], len(keys) - REMOVED[key[0]]) for key, keys in before.items()}
    after = contents(two_users)
    assert {len(erasure.exported(two_users, [GONE], e).collect()) for e in ENTITIES} == {2, 6}
    assert {r.removed for r in erasure.erase(two_users, [GONE]).collect()} == {0} and contents(two_users) == after
    rollover.rollover_all(two_users)
    assert not [r for e in ENTITIES for t in erasure.TIERS for r in two_users.read(t, e).collect() if GONE in tuple(r)]


@pytest.mark.parametrize("call", [1, 3, 6])
def test_erasure_stopped_and_run_again(spark, two_users, monkeypatch, call):
    """Stopped when the given number of tables is about to be rewritten; made-up rows of the other user arrive meanwhile."""
    monkeypatch.setattr(erasure, "run_all", lambda actions: [action() for action in actions])
    with monkeypatch.context() as patch:
        stop_at(patch, "write_new", fs, call)
        with pytest.raises(RuntimeError, match="made-up stop"):
            erasure.erase(two_users, [GONE])
    two_users.append_live(POST, frame(spark, POST, [("late", T1, STAYS, "x")]))
    erasure.erase(two_users, [GONE])
    found = contents(two_users)
    assert found["post", "live"] == {"livep2", "livep3", "late"}
    assert found["like", "live"] == {"livel3", "livel4"} and found["like", "archive"] == {"archivel3", "archivel4"}
    assert {e.name: erasure.exported(two_users, [GONE], e).count() for e in ENTITIES} == {k: 2 * n for k, n in REMOVED.items()}


def test_erasure_matches_reference_sql(spark, sf001):
    assert collect(erasure.erase_users(spark, sf001)) == duck_rows(duck(sf001), erasure.ERASE_USERS_SQL)
