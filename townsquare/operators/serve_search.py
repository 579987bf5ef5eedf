"""Answering a whole log of brand-search requests in one job.

Each request names a brand and optional day bounds. Rather than scanning the archive once per
request, the job:

1. takes the distinct lower-cased brands of the valid requests;
2. splits every archived text into its distinct pairs of neighbouring characters and joins them to
   the first pair of each brand, so that a text only meets brands that may be in it; those are then
   searched for in full, and hits are counted per brand and day;
3. adds the counts up over time, so that the hits between two days are the difference of two totals,
   and looks up both totals of each request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.functions.text import MIN_BRAND_LENGTH
from townsquare.functions.time import day_start
from townsquare.functions.urls import param

SEARCH_PATHS = ("/api/search", "/api/search/date/from", "/api/search/date/to", "/api/search/date/any")

DAY_MICROS = 86_400_000_000
# Places in time before and after all days, for searches without a bound.
ALWAYS, NEVER = -(1 << 40), 1 << 40


def parse_search_requests(requests: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(request_id, brand, start_day, end_day)`` of every search request, values URL-decoded.

    ``/date/from`` takes its start day from ``q``, ``/date/to`` its end day from ``q``, and
    ``/date/any`` both from ``from`` and ``to``; a date route without its date parameters is the
    unbounded search.
    """
    path = F.col("path")
    q = param(F.col("query"), "q")
    start_any = param(F.col("query"), "from")
    end_any = param(F.col("query"), "to")
    both = start_any.isNotNull() & end_any.isNotNull()
    start = F.when(path == "/api/search/date/from", q).when((path == "/api/search/date/any") & both, start_any)
    end = F.when(path == "/api/search/date/to", q).when((path == "/api/search/date/any") & both, end_any)
    return requests.where((F.col("method") == "GET") & path.isin(*SEARCH_PATHS)).select(
        "request_id",
        *carry,
        param(F.col("query"), "brand").alias("brand"),
        start.alias("start_day"),
        end.alias("end_day"),
    )


def classify(searches: DataFrame) -> DataFrame:
    """Add ``status_pre`` (403 short brand, 400 bad date, null when the search must run) and bounds."""
    lo = day_start(F.col("start_day"))
    hi = day_start(F.col("end_day"))
    short = F.col("brand").isNull() | (F.char_length("brand") < MIN_BRAND_LENGTH)
    bad_date = (F.col("start_day").isNotNull() & lo.isNull()) | (F.col("end_day").isNotNull() & hi.isNull())
    return searches.select(
        "*",
        F.when(short, F.lit(403)).when(bad_date, F.lit(400)).alias("status_pre"),
        F.lower("brand").alias("needle"),
        lo.alias("lo"),
        hi.alias("hi"),
    )


def place(time: Column) -> Column:
    """Where a time lies among the days' midnights: even numbers are midnights, odd ones the day after each."""
    micros = F.unix_micros(time)
    into_day = F.pmod(micros, F.lit(DAY_MICROS))
    return ((micros - into_day) * 2 / DAY_MICROS).cast("long") + (into_day > 0).cast("long")


def hits_over_time(messages: DataFrame, posts: DataFrame, needles: DataFrame) -> DataFrame:
    """``(needle, place, message_hits, post_hits)`` for every distinct lower-cased brand that occurs."""
    rows = messages.select("text", "creation_time", F.lit(1).alias("message")).unionByName(
        posts.select("text", "creation_time", F.lit(0).alias("message"))
    )
    rows = rows.select(F.lower("text").alias("text"), place(F.col("creation_time")).alias("place"), "message")
    # Looking ahead from every position finds overlapping pairs.
    pairs = F.array_distinct(F.regexp_extract_all("text", F.lit("(?s)(?=(..))"), F.lit(1)))
    met = rows.select("*", F.explode(pairs).alias("pair")).join(
        needles.select("needle", F.substring("needle", 1, 2).alias("pair")), "pair"
    )
    return met.where(F.col("text").contains(F.col("needle"))).groupBy("needle", "place").agg(
        F.sum("message").alias("message_hits"), F.sum(1 - F.col("message")).alias("post_hits")
    )


def serve_searches(requests: DataFrame, messages: DataFrame, posts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per search request: ``(request_id, status, message_hits, post_hits)`` and the ``carry`` columns.

    status 403 for a brand under two characters (or none), 400 for an invalid day, else 200 when
    anything was found and 404 when nothing was; counts are null for 403 and 400.
    """
    searches = classify(parse_search_requests(requests, carry))
    # A hit at t counts when lo < t < hi, with lo and hi UTC midnights: those before hi, less those up to lo.
    ran = F.col("status_pre").isNull()
    start = F.struct(F.coalesce(place(F.col("lo")) + 1, F.lit(ALWAYS)).alias("place"), F.lit(-1).alias("sign"))
    end = F.struct(F.coalesce(place(F.col("hi")), F.lit(NEVER)).alias("place"), F.lit(1).alias("sign"))
    request = ["request_id", *carry, "status_pre"]
    bounds = searches.select(*request, F.when(ran, F.col("needle")).alias("needle"), F.inline(F.array(start, end)))
    asked = bounds.select("needle", "place").distinct()
    hits = hits_over_time(messages, posts, asked.select("needle").distinct())
    # At most a row or two for each brand and day, so one brand's timeline is short.
    timeline = hits.withColumn("asked", F.lit(False)).unionByName(
        asked.select("needle", "place", F.lit(0).alias("message_hits"), F.lit(0).alias("post_hits"), F.lit(True).alias("asked"))
    )
    earlier = Window.partitionBy("needle").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    kinds = ("message_hits", "post_hits")
    totals = timeline.select("needle", "place", "asked", *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(k) for k in kinds])
    answered = bounds.join(totals.where("asked"), ["needle", "place"], "left").groupBy(*request).agg(
        *[F.greatest(F.sum(F.col("sign") * F.col(k)), F.lit(0)).alias(k) for k in kinds]
    )
    found = F.when(F.col("message_hits") + F.col("post_hits") > 0, F.lit(200)).otherwise(F.lit(404))
    return answered.select(
        "request_id",
        F.coalesce("status_pre", found).cast("int").alias("status"),
        *[F.when(ran, F.col(k)).cast("long").alias(k) for k in kinds],
        *carry,
    )
