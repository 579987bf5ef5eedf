"""Intake jobs over a request log: per-entity events, rejects, full intake, and request to live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.entities import LIKE, LOCATION, MESSAGE, POST, USER, Entity
from townsquare.operators import intake as ops
from townsquare.plans import ingest as ingest_runs
from townsquare.plans import intake as runs
from townsquare.sources import fs, tables
from townsquare.sources.store import TierStore


def intake_entity(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """``(request_id, <wire fields>)`` for every accepted POST request of one entity."""
    return ops.events(ops.classify(tables.read_requests(spark, root)), entity)


def intake_users(spark: SparkSession, root: str) -> DataFrame:
    """Accepted user requests as user wire events (verified, stamped with the receive time)."""
    return intake_entity(spark, root, USER)


def intake_posts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted post requests as post wire events with a new id."""
    return intake_entity(spark, root, POST)


def intake_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted message requests as message wire events with a new id, not deleted."""
    return intake_entity(spark, root, MESSAGE)


def intake_likes(spark: SparkSession, root: str) -> DataFrame:
    """Accepted like requests as like wire events with a new id; an integer postId becomes text."""
    return intake_entity(spark, root, LIKE)


def intake_locations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted location requests as location wire events with a new id."""
    return intake_entity(spark, root, LOCATION)


def intake_store(spark: SparkSession, label: str) -> TierStore:
    return TierStore(spark, fs.run_folder(spark, label))


def intake_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every rejected POST request; return ``(request_id, path, reason, field)``."""
    store = intake_store(spark, "intake-rejects")
    runs.intake(store, tables.read_requests(spark, root))
    return runs.read_rejects(store)


def intake_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate and stamp every POST request; events go to one sink per topic, rejects to quarantine.

    Returns ``(request_id, topic, status, reason)`` for every POST request.
    """
    store = intake_store(spark, "intake-requests")
    return runs.intake(store, tables.read_requests(spark, root))


def request_to_live(spark: SparkSession, root: str) -> DataFrame:
    """Accept POST requests and store their events in a copy of the live tier, insert-if-absent.

    One row per accepted request: ``(request_id, topic, key, stored)``; the key is the email for
    users, else the new id. Earlier requests (smaller request id) win a key.
    """
    store = ingest_runs.store_over(spark, root, "request-to-live")
    runs.intake(store, tables.read_requests(spark, root))
    status = ingest_runs.ingest(store, runs.events_as_inbound(store), ledger_name="request_ingest")
    return status.select(F.col("arrival_seq").alias("request_id"), "topic", "key", "stored")


# Reference SQL (DuckDB dialect) for the classification of POST requests.


def _classification_sql() -> str:
    from townsquare.entities import ENTITIES
    from townsquare.operators.intake import INTEGER_FIELDS

    topic = "CASE path " + " ".join(f"WHEN '{e.post_path}' THEN '{e.name}'" for e in ENTITIES) + " END"

    def check(field: str) -> str:
        allowed = "('VARCHAR', 'BIGINT', 'UBIGINT')" if field in INTEGER_FIELDS else "('VARCHAR')"
        return (
            f"CASE WHEN NOT json_exists(jb, '$.{field}') THEN 'missing_field' "
            f"WHEN json_type(jb, '$.{field}') = 'NULL' THEN 'null_field' "
            f"WHEN json_type(jb, '$.{field}') NOT IN {allowed} THEN 'wrong_type' END"
        )

    def first(e, value) -> str:
        return "coalesce(" + ", ".join(value(f) for f in e.request_fields) + ")"

    reason = "CASE " + " ".join(f"WHEN topic = '{e.name}' THEN {first(e, check)}" for e in ENTITIES) + " END"
    field = (
        "CASE "
        + " ".join(
            f"WHEN topic = '{e.name}' THEN {first(e, lambda f: f'CASE WHEN ({check(f)}) IS NOT NULL THEN {chr(39)}{f}{chr(39)} END')}"
            for e in ENTITIES
        )
        + " END"
    )
    return f"""
WITH v AS (
  SELECT request_id, path, {topic} AS topic,
         CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{{}}' END AS jb,
         coalesce(json_valid(body), false) AS valid
  FROM api_requests WHERE method = 'POST'
),
p AS (SELECT *, valid AND json_type(jb) = 'OBJECT' AS obj FROM v),
c AS (
  SELECT request_id, path, topic,
         CASE WHEN NOT obj THEN 'malformed' ELSE {reason} END AS reason,
         CASE WHEN obj THEN {field} END AS field
  FROM p
)
SELECT request_id, path, topic, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, field
FROM c
"""


CLASSIFICATION_SQL = _classification_sql()

INTAKE_REQUESTS_SQL = f"SELECT request_id, topic, status, reason FROM ({CLASSIFICATION_SQL})"

INTAKE_REJECTS_SQL = f"SELECT request_id, path, reason, field FROM ({CLASSIFICATION_SQL}) WHERE status = 'rejected'"


def _id_sql(t: str = "a") -> str:
    """The name-based id of an accepted request (same formula as ``functions.ids``)."""
    from townsquare.functions.ids import REQUEST_ID_NAMESPACE

    h = (
        f"md5(concat_ws('|', '{REQUEST_ID_NAMESPACE}', CAST({t}.request_id AS VARCHAR), "
        f"CAST(epoch_ms({t}.received_at) AS VARCHAR), {t}.path))"
    )
    digit = f"(list_position(['0','1','2','3','4','5','6','7','8','9','a','b','c','d','e','f'], substr({h}, 17, 1)) - 1)"
    variant = f"lower(printf('%x', ({digit} & 3) | 8))"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-3' || substr({h}, 14, 3) || '-' || "
        f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12)"
    )


def _value_sql(name: str, t: str = "a") -> str:
    from townsquare.operators.intake import INTEGER_FIELDS

    if name == "id":
        return _id_sql(t)
    if name == "creationTime":
        return f"epoch_ms({t}.received_at)"
    if name == "verified":
        return "true"
    if name == "deleted":
        return "false"
    if name in INTEGER_FIELDS:
        return (
            f"CASE WHEN json_type({t}.body, '$.{name}') = 'VARCHAR' THEN json_extract_string({t}.body, '$.{name}') "
            f"ELSE CAST(json_extract({t}.body, '$.{name}') AS VARCHAR) END"
        )
    return f"json_extract_string({t}.body, '$.{name}')"


def intake_sql(entity: Entity) -> str:
    cols = ", ".join(f"{_value_sql(f)} AS {f}" for f in entity.wire_fields)
    return (
        f"SELECT a.request_id, {cols} FROM api_requests a JOIN ({CLASSIFICATION_SQL}) c "
        f"ON a.request_id = c.request_id WHERE c.topic = '{entity.name}' AND c.status = 'accepted'"
    )


INTAKE_USERS_SQL = intake_sql(USER)
INTAKE_POSTS_SQL = intake_sql(POST)
INTAKE_MESSAGES_SQL = intake_sql(MESSAGE)
INTAKE_LIKES_SQL = intake_sql(LIKE)
INTAKE_LOCATIONS_SQL = intake_sql(LOCATION)


def _request_to_live_sql() -> str:
    from townsquare.entities import ENTITIES

    parts = []
    for e in ENTITIES:
        key = f"json_extract_string(a.body, '$.{e.key}')" if e is USER else _id_sql("a")
        parts.append(
            f"SELECT a.request_id, '{e.name}' AS topic, {key} AS key FROM api_requests a JOIN ({CLASSIFICATION_SQL}) c "
            f"ON a.request_id = c.request_id WHERE c.topic = '{e.name}' AND c.status = 'accepted'"
        )
    accepted = " UNION ALL ".join(parts)
    return f"""
WITH acc AS ({accepted}),
firsts AS (SELECT topic, key, min(request_id) AS first_id FROM acc GROUP BY topic, key)
SELECT acc.request_id, acc.topic, acc.key,
       (acc.request_id = firsts.first_id
        AND NOT (acc.topic = 'user' AND acc.key IN (SELECT email FROM live_users))) AS stored
FROM acc JOIN firsts ON acc.topic = firsts.topic AND acc.key = firsts.key
"""


REQUEST_TO_LIVE_SQL = _request_to_live_sql()
