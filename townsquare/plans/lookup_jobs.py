"""Bulk two-tier lookups driven by the GET requests of the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from townsquare.entities import ENTITIES, LIKE, LOCATION, MESSAGE, POST, USER, Entity
from townsquare.operators import lookup
from townsquare.sources import tables


def lookup_entity(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """``(lookup_key, tier, <stored columns>)`` for every distinct key the log asks for and finds."""
    requests = tables.read_requests(spark, root)
    return lookup.tiered_lookup(
        lookup.requested_keys(requests, entity),
        tables.read_archive(spark, root, entity),
        tables.read_live(spark, root, entity),
        entity,
    )


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    """Users by email (trimmed of control characters and spaces)."""
    return lookup_entity(spark, root, USER)


def lookup_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts by id."""
    return lookup_entity(spark, root, POST)


def lookup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages by id."""
    return lookup_entity(spark, root, MESSAGE)


def lookup_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes by id."""
    return lookup_entity(spark, root, LIKE)


def lookup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations by id."""
    return lookup_entity(spark, root, LOCATION)


def serve_lookups(spark: SparkSession, root: str) -> DataFrame:
    """One answer per GET lookup request: ``(request_id, entity, status, tier, found_key)``."""
    return lookup.serve_all(
        tables.read_requests(spark, root),
        {e: tables.read_archive(spark, root, e) for e in ENTITIES},
        {e: tables.read_live(spark, root, e) for e in ENTITIES},
    )


# Reference SQL (DuckDB dialect) for the lookups: the requested keys, then the two-tier rule.


def _param_sql(name: str) -> str:
    """URL-decoded value of the first ``name=`` parameter of ``query`` (``+`` read as a space)."""
    raw = f"list_filter(string_split(query, '&'), lambda x: starts_with(x, '{name}='))[1]"
    return f"url_decode(replace(substr({raw}, {len(name) + 2}), '+', '%20'))"


def lookup_sql(entity: Entity) -> str:
    k = entity.key
    cols = ", ".join(f"t.{c}" for c in entity.stored_columns)
    key = _param_sql(entity.lookup_param)
    if entity.trim_lookup_key:
        key = f"trim({key}, '{''.join(chr(c) for c in range(1, 0x21))}' || chr(0))"
    return f"""
WITH keys AS (
  SELECT DISTINCT {key} AS lookup_key FROM api_requests
  WHERE method = 'GET' AND path = '{entity.lookup_path}' AND {key} IS NOT NULL
),
arch AS (
  SELECT k.lookup_key, {cols}, count(*) OVER (PARTITION BY k.lookup_key) AS n
  FROM keys k JOIN archive_{entity.plural} t ON lower(t.{k}) = lower(k.lookup_key)
),
hit AS (SELECT * EXCLUDE (n) FROM arch WHERE n = 1)
SELECT lookup_key, 'archive' AS tier, * EXCLUDE (lookup_key) FROM hit
UNION ALL
SELECT k.lookup_key, 'live' AS tier, {cols}
FROM keys k JOIN live_{entity.plural} t ON t.{k} = k.lookup_key
WHERE k.lookup_key NOT IN (SELECT lookup_key FROM hit)
"""


LOOKUP_USERS_SQL = lookup_sql(USER)
LOOKUP_POSTS_SQL = lookup_sql(POST)
LOOKUP_MESSAGES_SQL = lookup_sql(MESSAGE)
LOOKUP_LIKES_SQL = lookup_sql(LIKE)
LOOKUP_LOCATIONS_SQL = lookup_sql(LOCATION)


def _serve_sql(entity: Entity) -> str:
    k = entity.key
    key = _param_sql(entity.lookup_param)
    if entity.trim_lookup_key:
        key = f"trim({key}, '{''.join(chr(c) for c in range(1, 0x21))}' || chr(0))"
    return f"""
SELECT r.request_id, '{entity.name}' AS entity,
       CASE WHEN a.n = 1 OR l.{k} IS NOT NULL THEN 200 ELSE 404 END AS status,
       CASE WHEN a.n = 1 THEN 'archive' WHEN l.{k} IS NOT NULL THEN 'live' END AS tier,
       CASE WHEN a.n = 1 THEN a.found WHEN l.{k} IS NOT NULL THEN l.{k} END AS found_key
FROM (SELECT request_id, {key} AS k FROM api_requests WHERE method = 'GET' AND path = '{entity.lookup_path}') r
JOIN (
  SELECT q.request_id, count(t.{k}) AS n, min(t.{k}) AS found
  FROM (SELECT request_id, {key} AS k FROM api_requests WHERE method = 'GET' AND path = '{entity.lookup_path}') q
  LEFT JOIN archive_{entity.plural} t ON lower(t.{k}) = lower(q.k)
  GROUP BY q.request_id
) a ON a.request_id = r.request_id
LEFT JOIN live_{entity.plural} l ON l.{k} = r.k
"""


SERVE_LOOKUPS_SQL = " UNION ALL ".join(_serve_sql(e) for e in ENTITIES)
