"""Reports over everything stored: dangling references, brands by week, and user profiles.

Inputs are whole tables of both tiers, merged so that an archived row wins over a live one with its key. A rollover
therefore changes no report. Sums are made per key before tables are joined, so that busy authors and viral posts cost
one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsquare.entities import LIKE, LOCATION, MESSAGE, POST, USER, Entity
from townsquare.functions.text import mentions
from townsquare.functions.time import utc_date

Tables = Mapping[Entity, DataFrame]

#: Each field that names another record, and the entity whose key it should be.
REFERENCES = (
    (POST, "author", USER),
    (MESSAGE, "author", USER),
    (MESSAGE, "receiver", USER),
    (LIKE, "author", USER),
    (LIKE, "post_id", POST),
    (LOCATION, "author", USER),
)


def union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def broken_references(tables: Tables) -> DataFrame:
    """``(entity, id, field, value, problem, suggestion)`` of every reference to a record that doesn't exist.

    Each distinct value is judged once, against keys grouped by their lower-case form: the exact key makes it sound, one
    key in another case is suggested, and several make the suggestion ambiguous.
    """
    references = union(
        [
            tables[e].select(F.lit(e.name).alias("entity"), "id", F.lit(field).alias("field"), F.col(field).alias("value"), F.lit(target.name).alias("target"))
            for e, field, target in REFERENCES
        ]
    )
    keys = union([tables[e].select(F.lit(e.name).alias("target"), F.col(e.key).alias("key")) for e in (USER, POST)])
    named = references.where("value IS NOT NULL").select("target", "value").distinct()
    sound = named.join(keys.select("target", F.col("key").alias("value")), ["target", "value"], "left_anti")
    folded = keys.groupBy("target", F.lower("key").alias("folded")).agg(F.count_distinct("key").alias("keys"), F.min("key").alias("key"))
    unsound = sound.withColumn("folded", F.lower("value")).join(folded, ["target", "folded"], "left").select(
        "target",
        "value",
        F.when(F.col("keys").isNull(), "unknown").otherwise("case").alias("problem"),
        F.when(F.col("keys") == 1, F.col("key")).alias("suggestion"),
    )
    missing = references.where("value IS NULL").select("entity", "id", "field", "value", F.lit("missing").alias("problem"), F.lit(None).cast("string").alias("suggestion"))
    return references.join(unsound, ["target", "value"]).select(*missing.columns).unionByName(missing)


def week_start(time: Column) -> Column:
    """The Monday of the UTC week of a time."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def brand_report(tables: Tables, brands: Sequence[str]) -> DataFrame:
    """``(brand, week_start, posts, messages, authors, likes)`` for each brand and week with a mention.

    ``authors`` counts people once over posts and messages; ``likes`` are those of the mentioning posts, whenever given.
    """
    named = F.filter(F.array(*[F.lit(b) for b in brands]), lambda b: mentions(F.col("text"), b))

    def mentioning(e: Entity) -> DataFrame:
        rows = tables[e].select("id", "author", week_start(F.col("creation_time")).alias("week_start"), named.alias("brands"))
        return rows.where(F.size("brands") > 0)

    liked = tables[LIKE].groupBy(F.col("post_id").alias("id")).agg(F.count("*").alias("likes"))
    rows = [
        mentioning(POST).join(liked, "id", "left").withColumn("is_post", F.lit(True)),
        mentioning(MESSAGE).withColumn("likes", F.lit(0)).withColumn("is_post", F.lit(False)),
    ]
    by_brand = union(rows).select(F.explode("brands").alias("brand"), "week_start", "author", "is_post", "likes")
    # One row per author first: a busy one would otherwise send all posts to the task that counts authors.
    by_author = by_brand.groupBy("brand", "week_start", "author").agg(
        F.count_if("is_post").alias("posts"), F.count_if(~F.col("is_post")).alias("messages"), F.sum("likes").alias("likes")
    )
    return by_author.groupBy("brand", "week_start").agg(
        F.sum("posts").alias("posts"), F.sum("messages").alias("messages"), F.count("author").alias("authors"), F.coalesce(F.sum("likes"), F.lit(0)).alias("likes")
    )


PLACE = "struct<creation_time: timestamp, id: string, city: string, country: string>"
COUNTS = ("posts", "messages_sent", "messages_received", "likes_given", "likes_received")


def user_profiles(tables: Tables) -> DataFrame:
    """One row per user: counts of what they did and got, when they were last active, and their latest place.

    Every table adds one row per user with its own counts, and these are added up in one aggregation. The latest place
    is a maximum, so no history is sorted. Of places at the same time the one with the greatest id counts.
    """

    def part(rows: DataFrame, user: str, count: str | None, value: Column | None = None, active: bool = True, place: Column | None = None) -> DataFrame:
        own = F.count("*") if value is None else F.sum(value)
        summed = rows.where(F.col(user).isNotNull()).groupBy(F.col(user).alias("email")).agg(
            *[(own if c == count else F.lit(0)).cast("long").alias(c) for c in COUNTS],
            (F.max("creation_time") if active else F.lit(None).cast("timestamp")).alias("last_active"),
            (F.max(place) if place is not None else F.lit(None).cast(PLACE)).cast(PLACE).alias("place"),
        )
        return summed

    liked = tables[LIKE].groupBy(F.col("post_id").alias("id")).agg(F.count("*").alias("likes"))
    parts = [
        part(tables[POST], "author", "posts"),
        part(tables[MESSAGE], "author", "messages_sent"),
        part(tables[MESSAGE], "receiver", "messages_received", active=False),
        part(tables[LIKE], "author", "likes_given"),
        part(tables[POST].select("id", "author").join(liked, "id"), "author", "likes_received", F.col("likes"), active=False),
        part(tables[LOCATION], "author", None, place=F.struct("creation_time", "id", "city", "country")),
    ]
    activity = union(parts).groupBy("email").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("last_active").alias("last_active"), F.max("place").alias("place")
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTS]
    return tables[USER].select("email").join(activity, "email", "left").select("email", *counts, "last_active", "place.city", "place.country")
