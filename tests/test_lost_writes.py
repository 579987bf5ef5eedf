"""Live rows that a rollover would replace: found, saved as they are, and gone after the rollover."""

from tests.helpers import collect, duck, duck_rows, frame, ts, write_table
from townsquare.entities import ENTITIES, POST, USER
from townsquare.plans import lost_writes as job
from townsquare.plans import rollover
from townsquare.sources import tables
from townsquare.sources.store import TierStore

T = [ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:01")]


def test_lost_writes_match_reference_sql_and_are_saved(spark, sf001, scratch):
    found = collect(job.lost_writes(spark, sf001, f"{scratch}/saved"))
    assert found and found == duck_rows(duck(sf001), job.LOST_WRITES_SQL)
    for e in ENTITIES:
        saved = spark.read.parquet(f"{scratch}/saved/{e.plural}")
        assert saved.columns == e.stored_columns
        assert sorted(r[e.key] for r in saved.collect()) == sorted(key for entity, key, *_ in found if entity == e.name)
        assert saved.exceptAll(tables.read_live(spark, sf001, e).select(*saved.columns)).count() == 0


def test_nulls_leftovers_and_a_rollover(spark, scratch):
    """Made-up posts: an identical leftover, a null against a value, two nulls, a key in other case, and one not archived."""
    archived = [("p1", T[0], "a", "same"), ("p2", T[0], None, "x"), ("p3", T[0], None, None), ("p4", T[0], "a", "x"), ("p5", T[0], "a", "old")]
    live = [("p1", T[0], "a", "same"), ("p2", T[0], "a", "x"), ("p3", T[0], None, None), ("P4", T[1], "a", "y"), ("p5", T[1], "a", "new"), ("p6", T[0], "a", "x")]
    users = [("u@x", T[0], "f", "l", "n", True)], [("u@x", T[0], "f", "l", "other", True)]
    for e, (old, new) in {POST: (archived, live), USER: users}.items():
        write_table(spark, f"{scratch}/t", f"archive_{e.plural}", frame(spark, e, old).selectExpr("*", "CAST(creation_time AS DATE) AS event_date"))
        write_table(spark, f"{scratch}/t", f"live_{e.plural}", frame(spark, e, new))
    found = {r.key: (r.entity, r.changed) for r in job.lost_writes(spark, f"{scratch}/t").collect()}
    assert found == {"p2": ("post", ["author"]), "p5": ("post", ["creation_time", "text"]), "u@x": ("user", ["nickname"])}

    store = TierStore(spark, f"{scratch}/store", base=f"{scratch}/t")
    rollover.rollover_all(store)
    for e in ENTITIES:
        assert job.clashes(store.read_archive(e), store.read_live(e), e).count() == 0
