"""Brand search over posts and messages.

A hit is a row whose lower-cased text contains the lower-cased brand as a literal substring.
Optional day bounds are exclusive on both sides: *after* a day means strictly later than its
00:00 UTC, *before* a day means strictly earlier than its 00:00 UTC, so that day itself is out.

Results are one flat, unordered DataFrame ``(kind, id, author, creation_time, receiver, text)``
with ``kind`` ``message`` or ``post`` and a null receiver for posts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.functions.text import check_brand, mentions
from townsquare.functions.time import parse_day, render_time

HIT_COLUMNS = ("kind", "id", "author", "creation_time", "receiver", "text")


def time_window(after: str | None = None, before: str | None = None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Parse optional strict ``yyyy-MM-dd`` bounds into UTC midnights (``ValueError`` if invalid)."""
    return (parse_day(after) if after is not None else None, parse_day(before) if before is not None else None)


def in_window(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Rows created strictly inside (lo, hi).

    On an archive table, whose ``event_date`` is the UTC date of ``creation_time``, the same bounds
    are added on ``event_date`` so whole partitions are skipped; Catalyst cannot derive that itself.
    """
    if lo is not None and hi is not None and lo >= hi:
        return df.where(F.lit(False))
    dated = "event_date" in df.columns
    if lo is not None:
        if dated:
            df = df.where(F.col("event_date") >= F.lit(lo.date()))
        df = df.where(F.col("creation_time") > F.lit(lo))
    if hi is not None:
        if dated:
            df = df.where(F.col("event_date") < F.lit(hi.date()))
        df = df.where(F.col("creation_time") < F.lit(hi))
    return df


def _hits(df: DataFrame, kind: str, brand: str, lo, hi) -> DataFrame:
    receiver = F.col("receiver") if kind == "message" else F.lit(None).cast("string")
    return in_window(df, lo, hi).where(mentions(F.col("text"), brand)).select(
        F.lit(kind).alias("kind"),
        "id",
        "author",
        "creation_time",
        receiver.alias("receiver"),
        "text",
    )


def search_mentions(
    messages: DataFrame,
    posts: DataFrame,
    brand: str,
    after: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Every message and post mentioning ``brand``, optionally strictly between two days."""
    check_brand(brand)
    lo, hi = time_window(after, before)
    return _hits(messages, "message", brand, lo, hi).unionByName(_hits(posts, "post", brand, lo, hi))


def hit_counts(hits: DataFrame) -> DataFrame:
    """Exactly one row: message hits, post hits, and whether anything was found."""
    return hits.agg(
        F.count_if(F.col("kind") == "message").alias("message_hits"),
        F.count_if(F.col("kind") == "post").alias("post_hits"),
    ).withColumn("found", (F.col("message_hits") + F.col("post_hits")) > 0)


def search_response(hits: DataFrame) -> DataFrame:
    """One record holding a ``messages`` array and a ``posts`` array of rendered hits.

    Every hit ends up in that single row, so this is the shape for one request's answer; large
    result sets are better written out row by row as JSON lines.
    """
    shown = hits.select(
        "kind",
        F.struct(
            "id", "author", render_time(F.col("creation_time")).alias("creation_time"), "receiver", "text"
        ).alias("m"),
        F.struct("id", "author", render_time(F.col("creation_time")).alias("creation_time"), "text").alias("p"),
    )
    # Sorted by id so the same hits always give the same record.
    return shown.agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == "message", F.col("m")))).alias("messages"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "post", F.col("p")))).alias("posts"),
    )


def many_brands(messages: DataFrame, posts: DataFrame, brands: Sequence[str]) -> DataFrame:
    """One row per (brand, message or post) that mentions it, for a fixed list of brands.

    Each row is tested against every brand in one pass over the tables; no join is needed.
    """
    for b in brands:
        check_brand(b)
    listed = F.array(*[F.lit(b) for b in brands])

    def per_kind(df: DataFrame, kind: str) -> DataFrame:
        lowered = df.select("id", "creation_time", F.lower(F.col("text")).alias("_text"))
        matched = lowered.select(
            F.explode(F.filter(listed, lambda b: F.coalesce(F.col("_text").contains(F.lower(b)), F.lit(False)))).alias(
                "brand"
            ),
            F.lit(kind).alias("kind"),
            "id",
            "creation_time",
        )
        return matched

    return per_kind(messages, "message").unionByName(per_kind(posts, "post"))
