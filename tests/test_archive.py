import pytest

from tests.helpers import frame, ts, write_table
from townsquare.entities import LOCATION, POST, USER
from townsquare.plans import rollover as roll
from townsquare.sources.store import TierStore
from townsquare.functions.time import utc_date
from pyspark.sql import functions as F

T0 = ts("2024-01-01 00:00:00")


def post(key, version, t=T0):
    """A made-up post row."""
    return (key, t, "author", f"{key} {version}")


def user(key, version):
    """A made-up user row."""
    return (key, T0, version, "last", "nick", True)


def store_with(spark, scratch, entity, archive_rows, live_rows):
    tables = f"{scratch}/tables"
    if archive_rows is not None:
        df = frame(spark, entity, archive_rows).withColumn("event_date", utc_date(F.col("creation_time")))
        write_table(spark, tables, f"archive_{entity.plural}", df)
    write_table(spark, tables, f"live_{entity.plural}", frame(spark, entity, live_rows))
    return TierStore(spark, f"{scratch}/store", base=tables)


def keys_and_values(df, entity):
    return sorted((r[entity.key], r[entity.stored_columns[-1]] if entity is not USER else r.firstname) for r in df.collect())


def test_first_rollover_creates_the_archive(spark, scratch):
    store = store_with(spark, scratch, POST, None, [post("a", "v"), post("b", "v")])
    roll.rollover(store, POST)
    assert sorted(r.id for r in store.read_archive(POST).collect()) == ["a", "b"]
    assert store.read_live(POST).count() == 0


def test_archived_row_wins_a_clash(spark, scratch):
    store = store_with(spark, scratch, POST, [post("a", "v1")], [post("a", "v2"), post("b", "v")])
    roll.rollover(store, POST)
    assert keys_and_values(store.read_archive(POST), POST) == [("a", "a v1"), ("b", "b v")]
    assert store.read_live(POST).count() == 0


def test_users_stay_live(spark, scratch):
    store = store_with(spark, scratch, USER, [user("a", "v1")], [user("a", "v2"), user("b", "v")])
    roll.rollover(store, USER)
    assert keys_and_values(store.read_archive(USER), USER) == [("a", "v1"), ("b", "v")]
    assert keys_and_values(store.read_live(USER), USER) == [("a", "v1"), ("b", "v")]


def test_rows_arriving_during_the_run_stay_live(spark, scratch, monkeypatch):
    store = store_with(spark, scratch, POST, [post("a", "v")], [post("b", "v")])
    real_append = store.append_archive

    def append_then_arrive(entity, rows):
        real_append(entity, rows)
        store.append_live(entity, frame(spark, POST, [post("c", "v")]))

    monkeypatch.setattr(store, "append_archive", append_then_arrive)
    roll.rollover(store, POST)
    assert sorted(r.id for r in store.read_archive(POST).collect()) == ["a", "b"]
    assert [r.id for r in store.read_live(POST).collect()] == ["c"]


def test_rerun_after_a_stop_before_the_purge(spark, scratch):
    store = store_with(spark, scratch, POST, [post("a", "v"), post("b", "v")], [post("b", "v")])
    roll.rollover(store, POST)
    assert sorted(r.id for r in store.read_archive(POST).collect()) == ["a", "b"]
    assert store.read_live(POST).count() == 0


def test_second_run_changes_nothing(spark, scratch):
    store = store_with(spark, scratch, LOCATION, [], [("x", T0, "a", "city", "country"), ("y", T0, "a", "c", "d")])
    roll.rollover(store, LOCATION)
    first = sorted(map(tuple, store.read_archive(LOCATION).collect()))
    roll.rollover(store, LOCATION)
    assert sorted(map(tuple, store.read_archive(LOCATION).collect())) == first
    assert store.read_live(LOCATION).count() == 0


def test_late_rows_land_in_old_partitions(spark, scratch):
    late = ts("2025-03-01 00:00:00")
    store = store_with(spark, scratch, POST, None, [post("a", "v", late)])
    roll.rollover(store, POST)
    assert [str(r.event_date) for r in store.read_archive(POST).collect()] == ["2025-03-01"]


@pytest.mark.parametrize("job_name", ["archive_restore", "live_purge", "archive_rollover", "archive_all"])
def test_archive_jobs_match_reference_sql(spark, sf001, job_name):
    from tests.helpers import collect, duck, duck_rows
    from townsquare.plans import archive_jobs as jobs

    sql = getattr(jobs, job_name.upper() + "_SQL")
    assert collect(getattr(jobs, job_name)(spark, sf001)) == duck_rows(duck(sf001), sql)


@pytest.mark.parametrize("name", ["post", "user"])
def test_rows_arriving_during_the_rewrite_stay_live(spark, scratch, name, monkeypatch):
    """A made-up row is appended after the new live table's content is decided, before it is committed."""
    from townsquare.entities import entity as entity_named
    from townsquare.plans import rollover
    from townsquare.sources.store import TierStore

    entity, store = entity_named(name), TierStore(spark, scratch)
    row = lambda key: spark.range(1).select(
        *(F.lit(key if f.name == entity.key else None).cast(f.dataType).alias(f.name) if f.name != "creation_time" else F.timestamp_seconds(F.lit(1)).alias(f.name) for f in entity.stored.fields)
    )
    store.append_live(entity, row("early"))
    write = TierStore.replace_live

    def slow(self, e, rows, replaced):
        store.append_live(e, row("late"))
        return write(self, e, rows, replaced)

    monkeypatch.setattr(TierStore, "replace_live", slow)
    rollover.rollover(store, entity)
    live = {r[entity.key] for r in store.read_live(entity).collect()}
    assert live == ({"early", "late"} if entity.retain_live else {"late"})


@pytest.mark.parametrize("name, job", [("post", "rollover"), ("user", "rollover"), ("post", "purge")])
@pytest.mark.parametrize("moment", ["move", "write_new"])
def test_rows_appended_once_the_first_rewrite_is_written(spark, scratch, name, job, moment, monkeypatch):
    """The store's first rewrite of a base table, with a made-up row appended while the new files are being put in place."""
    from townsquare.entities import entity as entity_named
    from townsquare.sources import fs

    entity, make = entity_named(name), user if name == "user" else post
    store = store_with(spark, scratch, entity, [make("a", "archived")], [make("a", "live"), make("b", "v")])
    real, arrived = getattr(fs, moment), []

    def arrive_first(*args):
        if not arrived:
            arrived.append(1)
            store.append_live(entity, frame(spark, entity, [make("c", "late")]))
        return real(*args)

    monkeypatch.setattr(fs, moment, arrive_first)
    getattr(roll, job)(store, entity)
    assert arrived
    live = dict(keys_and_values(store.read_live(entity), entity))
    if name == "user":
        assert live == {"a": "archived", "b": "v", "c": "late"}
    else:
        assert sorted(live) == (["c"] if job == "rollover" else ["b", "c"])
