"""Reports over both tiers of a tables folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from townsquare.entities import ENTITIES, LIKE, MESSAGE, POST, USER, Entity
from townsquare.operators import brand_words as words
from townsquare.operators import inbox as conversations
from townsquare.operators import influence, insights
from townsquare.operators.archive import merge_tiers
from townsquare.plans.search_jobs import DATA_BRANDS
from townsquare.sources import files, fs, tables


def everything(spark: SparkSession, root: str, entities: Sequence[Entity] = ENTITIES) -> dict[Entity, DataFrame]:
    """Every stored record of the entities: the archive, and live rows whose key isn't archived."""
    return {e: merge_tiers(tables.read_archive(spark, root, e), tables.read_live(spark, root, e), e) for e in entities}


def influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank users by the likes of others: ``(email, fans, influence)``."""
    stored = everything(spark, root, (USER, POST, LIKE))
    return influence.influence(stored[USER], stored[POST], stored[LIKE])


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """List references to users and posts that don't exist, with the key that was probably meant."""
    return insights.broken_references(everything(spark, root))


def brand_report(spark: SparkSession, root: str, brands: Sequence[str] = DATA_BRANDS) -> DataFrame:
    """Count each brand's mentions, authors and likes by week."""
    return insights.brand_report(everything(spark, root), brands)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Sum up what each user did and got."""
    return insights.user_profiles(everything(spark, root))


def inbox(spark: SparkSession, root: str) -> DataFrame:
    """List every user's conversations with the latest message and how many await an answer."""
    return conversations.inbox(everything(spark, root, (MESSAGE,))[MESSAGE])


def brand_words(spark: SparkSession, root: str, brands: Sequence[str] = DATA_BRANDS, top: int = 20) -> DataFrame:
    """Find the words that people use most characteristically when they mention each brand."""
    stored = everything(spark, root, (POST, MESSAGE))
    counts = words.word_counts(stored[POST].select("text").unionByName(stored[MESSAGE].select("text")), brands)
    folder = fs.run_folder(spark, "brand-words")
    files.write_parquet(counts, folder, mode="errorifexists")
    return words.characteristic_words(spark.read.schema(counts.schema).parquet(folder), brands, top)


# Reference SQL (DuckDB dialect).

_STORED = ", ".join(
    f"{e.plural} AS (SELECT {', '.join(e.stored_columns)} FROM archive_{e.plural} UNION ALL SELECT {', '.join(e.stored_columns)} "
    f"FROM live_{e.plural} WHERE {e.key} NOT IN (SELECT {e.key} FROM archive_{e.plural}))"
    for e in ENTITIES
)

BROKEN_REFERENCES_SQL = f"WITH {_STORED}, refs AS (" + " UNION ALL ".join(
    f"SELECT '{e.name}' AS entity, id, '{field}' AS field, {field} AS value, '{target.name}' AS target FROM {e.plural}"
    for e, field, target in insights.REFERENCES
) + """), keys AS (SELECT 'user' AS target, email AS key FROM users UNION ALL SELECT 'post', id FROM posts),
folded AS (SELECT target, lower(key) AS low, count(*) AS n, min(key) AS key FROM keys GROUP BY ALL)
SELECT r.entity, r.id, r.field, r.value,
       CASE WHEN r.value IS NULL THEN 'missing' WHEN f.n IS NULL THEN 'unknown' ELSE 'case' END AS problem,
       CASE WHEN f.n = 1 THEN f.key END AS suggestion
FROM refs r LEFT JOIN folded f ON f.target = r.target AND f.low = lower(r.value)
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.target = r.target AND k.key = r.value)
"""

BRAND_REPORT_SQL = f"WITH {_STORED}, brands AS (SELECT unnest({list(DATA_BRANDS)}) AS brand), " + """
found AS (
  SELECT brand, CAST(date_trunc('week', creation_time AT TIME ZONE 'UTC') AS DATE) AS week_start, r.*
  FROM brands JOIN (SELECT 1 AS post, id, author, creation_time, text FROM posts
                    UNION ALL SELECT 0, id, author, creation_time, text FROM messages) r ON contains(lower(text), lower(brand))
),
liked AS (SELECT post_id, count(*) AS n FROM likes GROUP BY post_id)
SELECT brand, week_start, count(*) FILTER (post = 1) AS posts, count(*) FILTER (post = 0) AS messages,
       count(DISTINCT author) AS authors, CAST(coalesce(sum(n) FILTER (post = 1), 0) AS BIGINT) AS likes
FROM found LEFT JOIN liked ON post = 1 AND post_id = id GROUP BY brand, week_start
"""

USER_PROFILES_SQL = f"WITH {_STORED}, " + """
sent AS (SELECT author, count(*) AS n, max(creation_time) AS t FROM messages GROUP BY author),
got AS (SELECT receiver, count(*) AS n FROM messages GROUP BY receiver),
wrote AS (SELECT author, count(*) AS n, max(creation_time) AS t FROM posts GROUP BY author),
gave AS (SELECT author, count(*) AS n, max(creation_time) AS t FROM likes GROUP BY author),
earned AS (SELECT p.author, count(*) AS n FROM likes l JOIN posts p ON l.post_id = p.id GROUP BY p.author),
places AS (SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY author ORDER BY creation_time DESC, id DESC) = 1)
SELECT email, coalesce(wrote.n, 0) AS posts, coalesce(sent.n, 0) AS messages_sent, coalesce(got.n, 0) AS messages_received,
       coalesce(gave.n, 0) AS likes_given, coalesce(earned.n, 0) AS likes_received,
       greatest(wrote.t, sent.t, gave.t, places.creation_time) AS last_active, city, country
FROM users LEFT JOIN sent ON sent.author = email LEFT JOIN got ON got.receiver = email LEFT JOIN wrote ON wrote.author = email
LEFT JOIN gave ON gave.author = email LEFT JOIN earned ON earned.author = email LEFT JOIN places ON places.author = email
"""

INBOX_SQL = f"WITH {_STORED}, " + """
sides AS (SELECT author AS email, receiver AS partner, true AS own, * FROM messages WHERE author <> receiver
          UNION ALL SELECT receiver, author, false, * FROM messages WHERE author <> receiver),
ranked AS (SELECT *, row_number() OVER (PARTITION BY email, partner ORDER BY creation_time, id) AS n FROM sides),
answered AS (SELECT *, coalesce(max(n) FILTER (own) OVER (PARTITION BY email, partner), 0) AS answer FROM ranked)
SELECT email, partner, count(*) FILTER (own) AS sent, count(*) FILTER (NOT own) AS received, count(*) FILTER (NOT own AND n > answer) AS unanswered,
       arg_max(id, n) AS last_id, max(creation_time) AS last_time, arg_max(author, n) AS last_author, arg_max_null(text, n) AS last_text
FROM answered GROUP BY email, partner
"""

BRAND_WORDS_SQL = f"WITH {_STORED}, brands AS (SELECT unnest({list(DATA_BRANDS)}) AS brand), " + r"""
rows AS (SELECT row_number() OVER () AS n, lower(text) AS text
         FROM (SELECT text FROM posts UNION ALL SELECT text FROM messages) WHERE text IS NOT NULL),
used AS (SELECT n, text, unnest(list_distinct(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM rows),
total AS (SELECT word, count(*) AS texts FROM used GROUP BY word),
joint AS (SELECT brand, word, count(*) AS mentions FROM brands JOIN used ON contains(text, lower(brand))
          WHERE NOT contains(word, lower(brand)) AND NOT list_contains(string_split(lower(brand), ' '), word) GROUP BY ALL),
cells AS (
  SELECT brand, word, mentions, texts, CAST(mentions AS DOUBLE) AS a, CAST(texts AS DOUBLE) AS w,
         CAST((SELECT count(*) FROM rows WHERE contains(text, lower(brand))) AS DOUBLE) AS m, CAST((SELECT count(*) FROM rows) AS DOUBLE) AS n
  FROM joint JOIN total USING (word)
),
scored AS (
  SELECT brand, word, mentions, texts, 2 * (
    a * ln(a * n / (w * m)) + CASE WHEN w > a THEN (w - a) * ln((w - a) * n / (w * (n - m))) ELSE 0 END
    + CASE WHEN m > a THEN (m - a) * ln((m - a) * n / ((n - w) * m)) ELSE 0 END
    + CASE WHEN n - w - m + a > 0 THEN (n - w - m + a) * ln((n - w - m + a) * n / ((n - w) * (n - m))) ELSE 0 END) AS score
  FROM cells WHERE a * n > w * m
)
SELECT brand, word, mentions, texts, score FROM scored
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY score DESC, word) <= 20
"""
