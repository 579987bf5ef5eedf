"""Brand-search jobs over the archived posts and messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from townsquare.entities import MESSAGE, POST
from townsquare.operators import search
from townsquare.operators.archive import merge_tiers
from townsquare.operators.serve_search import serve_searches as answer_searches
from townsquare.sources import tables

# The ten brands mentioned in the activity data, as they are spelled in reports.
DATA_BRANDS = ("Velora", "Tuskan", "Mivo", "Quilla", "Brantex", "Ostrik", "Lumea", "Pexar", "Pine Harbor", "Ko")

DEFAULT_BRAND = "Pexar"
DEFAULT_AFTER = "2026-02-01"
DEFAULT_BEFORE = "2026-03-01"


def _archive(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_archive(spark, root, MESSAGE), tables.read_archive(spark, root, POST)


def search_brand(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """All archived messages and posts mentioning ``brand`` (case-blind literal substring)."""
    messages, posts = _archive(spark, root)
    return search.search_mentions(messages, posts, brand)


def search_brand_after(
    spark: SparkSession, root: str, brand: str = DEFAULT_BRAND, after: str = DEFAULT_AFTER
) -> DataFrame:
    """Mentions created strictly after 00:00 UTC of ``after``."""
    messages, posts = _archive(spark, root)
    return search.search_mentions(messages, posts, brand, after=after)


def search_brand_before(
    spark: SparkSession, root: str, brand: str = DEFAULT_BRAND, before: str = DEFAULT_BEFORE
) -> DataFrame:
    """Mentions created strictly before 00:00 UTC of ``before`` (that day itself excluded)."""
    messages, posts = _archive(spark, root)
    return search.search_mentions(messages, posts, brand, before=before)


def search_brand_between(
    spark: SparkSession,
    root: str,
    brand: str = DEFAULT_BRAND,
    after: str = DEFAULT_AFTER,
    before: str = DEFAULT_BEFORE,
) -> DataFrame:
    """Mentions strictly between the two days' midnights; equal or reversed days give no rows."""
    messages, posts = _archive(spark, root)
    return search.search_mentions(messages, posts, brand, after=after, before=before)


def search_hit_counts(
    spark: SparkSession,
    root: str,
    brand: str = DEFAULT_BRAND,
    after: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """One row: message hits, post hits and whether anything was found."""
    messages, posts = _archive(spark, root)
    return search.hit_counts(search.search_mentions(messages, posts, brand, after=after, before=before))


def search_response(
    spark: SparkSession,
    root: str,
    brand: str = DEFAULT_BRAND,
    after: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """One record with a ``messages`` and a ``posts`` array of rendered hits."""
    messages, posts = _archive(spark, root)
    return search.search_response(search.search_mentions(messages, posts, brand, after=after, before=before))


def search_brand_fresh(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Search archived and live rows together, so rows stored since the last rollover are found."""
    messages = merge_tiers(tables.read_archive(spark, root, MESSAGE), tables.read_live(spark, root, MESSAGE), MESSAGE)
    posts = merge_tiers(tables.read_archive(spark, root, POST), tables.read_live(spark, root, POST), POST)
    return search.search_mentions(messages, posts, brand)


def search_many_brands(spark: SparkSession, root: str, brands: Sequence[str] = DATA_BRANDS) -> DataFrame:
    """One row per (brand, archived message or post mentioning it) for a list of brands."""
    messages, posts = _archive(spark, root)
    return search.many_brands(messages, posts, brands)


def serve_searches(spark: SparkSession, root: str) -> DataFrame:
    """Answer every search request of the request log against the archive."""
    messages, posts = _archive(spark, root)
    return answer_searches(tables.read_requests(spark, root), messages, posts)


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the
# jobs above return for their default parameters.

_MESSAGE_HITS = "SELECT 'message' AS kind, id, author, creation_time, receiver, text FROM {src} WHERE contains(lower(text), lower('{brand}'))"
_POST_HITS = "SELECT 'post' AS kind, id, author, creation_time, CAST(NULL AS VARCHAR) AS receiver, text FROM {src} WHERE contains(lower(text), lower('{brand}'))"
_LO = f"TIMESTAMPTZ '{DEFAULT_AFTER} 00:00:00+00'"
_HI = f"TIMESTAMPTZ '{DEFAULT_BEFORE} 00:00:00+00'"

SEARCH_BRAND_SQL = (
    _MESSAGE_HITS.format(src="archive_messages", brand=DEFAULT_BRAND)
    + " UNION ALL "
    + _POST_HITS.format(src="archive_posts", brand=DEFAULT_BRAND)
)

SEARCH_BRAND_AFTER_SQL = f"SELECT * FROM ({SEARCH_BRAND_SQL}) WHERE creation_time > {_LO}"

SEARCH_BRAND_BEFORE_SQL = f"SELECT * FROM ({SEARCH_BRAND_SQL}) WHERE creation_time < {_HI}"

SEARCH_BRAND_BETWEEN_SQL = f"SELECT * FROM ({SEARCH_BRAND_SQL}) WHERE creation_time > {_LO} AND creation_time < {_HI}"

SEARCH_HIT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE kind = 'message') AS message_hits,
       count(*) FILTER (WHERE kind = 'post') AS post_hits,
       count(*) > 0 AS found
FROM ({SEARCH_BRAND_SQL})
"""

SEARCH_BRAND_FRESH_SQL = (
    _MESSAGE_HITS.format(
        src="(SELECT id, creation_time, author, receiver, text FROM archive_messages UNION ALL "
        "SELECT * FROM live_messages WHERE id NOT IN (SELECT id FROM archive_messages))",
        brand=DEFAULT_BRAND,
    )
    + " UNION ALL "
    + _POST_HITS.format(
        src="(SELECT id, creation_time, author, text FROM archive_posts UNION ALL "
        "SELECT * FROM live_posts WHERE id NOT IN (SELECT id FROM archive_posts))",
        brand=DEFAULT_BRAND,
    )
)

SEARCH_MANY_BRANDS_SQL = (
    "WITH brands(brand) AS (VALUES "
    + ", ".join(f"('{b}')" for b in DATA_BRANDS)
    + ") "
    "SELECT b.brand, 'message' AS kind, m.id, m.creation_time FROM archive_messages m JOIN brands b "
    "ON contains(lower(m.text), lower(b.brand)) "
    "UNION ALL "
    "SELECT b.brand, 'post' AS kind, p.id, p.creation_time FROM archive_posts p JOIN brands b "
    "ON contains(lower(p.text), lower(b.brand))"
)


def _serve_searches_sql() -> str:
    from townsquare.operators.serve_search import SEARCH_PATHS
    from townsquare.plans.lookup_jobs import _param_sql

    paths = ", ".join(f"'{p}'" for p in SEARCH_PATHS)

    def day(col: str) -> str:
        return (
            f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%d')) END"
        )

    def hits(table: str) -> str:
        return (
            f"(SELECT count(*) FROM {table} x WHERE contains(lower(x.text), lower(c.brand)) "
            "AND (c.lo IS NULL OR x.creation_time > c.lo) AND (c.hi IS NULL OR x.creation_time < c.hi))"
        )

    return f"""
WITH s AS (
  SELECT request_id, path, {_param_sql('brand')} AS brand, {_param_sql('q')} AS q,
         {_param_sql('from')} AS f, {_param_sql('to')} AS t
  FROM api_requests WHERE method = 'GET' AND path IN ({paths})
),
b AS (
  SELECT request_id, brand,
         CASE WHEN path = '/api/search/date/from' THEN q
              WHEN path = '/api/search/date/any' AND f IS NOT NULL AND t IS NOT NULL THEN f END AS lo_text,
         CASE WHEN path = '/api/search/date/to' THEN q
              WHEN path = '/api/search/date/any' AND f IS NOT NULL AND t IS NOT NULL THEN t END AS hi_text
  FROM s
),
c AS (SELECT *, {day('lo_text')} AS lo, {day('hi_text')} AS hi FROM b),
d AS (
  SELECT request_id,
         CASE WHEN brand IS NULL OR length(brand) < 2 THEN 403
              WHEN (lo_text IS NOT NULL AND lo IS NULL) OR (hi_text IS NOT NULL AND hi IS NULL) THEN 400 END AS pre,
         CASE WHEN brand IS NOT NULL AND length(brand) >= 2 THEN {hits('archive_messages')} END AS m,
         CASE WHEN brand IS NOT NULL AND length(brand) >= 2 THEN {hits('archive_posts')} END AS p
  FROM c
)
SELECT request_id,
       CAST(coalesce(pre, CASE WHEN m + p > 0 THEN 200 ELSE 404 END) AS INTEGER) AS status,
       CASE WHEN pre IS NULL THEN m END AS message_hits,
       CASE WHEN pre IS NULL THEN p END AS post_hits
FROM d
"""


SERVE_SEARCHES_SQL = _serve_searches_sql()
