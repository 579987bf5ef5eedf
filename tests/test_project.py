from tests.helpers import collect, duck, duck_rows, frame, ts
from townsquare.entities import LIKE, USER
from townsquare.operators.project import to_response


def test_time_rendering_drops_milliseconds(spark):
    # A made-up like.
    likes = frame(spark, LIKE, [("l1", ts("2024-01-05 03:04:05.678"), "a", "p9")])
    row = to_response(likes, LIKE).collect()[0]
    assert row.creation_time == "Fri Jan 05 03:04:05 UTC 2024"
    assert row.postId == "p9"
    assert to_response(likes, LIKE).columns == ["id", "author", "creation_time", "postId"]


def test_rendering_ignores_the_session_time_zone(spark):
    likes = frame(spark, LIKE, [("l1", ts("2024-07-01 23:30:00"), "a", "p9")])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert to_response(likes, LIKE).collect()[0].creation_time == "Mon Jul 01 23:30:00 UTC 2024"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_user_response_shape(spark):
    # Made-up users, one with a null first name.
    users = frame(spark, USER, [("e@x", ts("2024-01-01 00:00:00"), "F", "L", "n", False), ("f@x", ts("2024-01-01 00:00:00"), None, "L", "n", True)])
    out = to_response(users, USER)
    assert out.columns == ["email", "creation_time", "firstName", "lastName", "nickname", "verified"]
    assert sorted((r.firstName, r.verified) for r in out.collect() if r.firstName) == [("F", False)]
    assert [r.firstName for r in out.collect() if r.email == "f@x"] == [None]


def test_projection_jobs_match_reference_sql(spark, sf001):
    from townsquare.plans import table_jobs as jobs

    con = duck(sf001)
    for job, sql in [
        (jobs.project_users, jobs.PROJECT_USERS_SQL),
        (jobs.project_posts, jobs.PROJECT_POSTS_SQL),
        (jobs.project_messages, jobs.PROJECT_MESSAGES_SQL),
        (jobs.project_likes, jobs.PROJECT_LIKES_SQL),
        (jobs.project_locations, jobs.PROJECT_LOCATIONS_SQL),
        (jobs.live_scan, jobs.LIVE_SCAN_SQL),
        (jobs.archive_scan, jobs.ARCHIVE_SCAN_SQL),
        (jobs.json_export, jobs.JSON_EXPORT_SQL),
        (jobs.archive_snapshot, jobs.ARCHIVE_SNAPSHOT_SQL),
    ]:
        assert collect(job(spark, sf001)) == duck_rows(con, sql), job.__name__


def test_missing_archive_reads_empty(spark, scratch):
    from townsquare.plans.table_jobs import archive_scan

    df = archive_scan(spark, scratch)
    assert df.count() == 0
    assert df.columns == ["id", "creation_time", "author", "receiver", "text", "event_date"]
