"""Conversations between pairs of users, seen from both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inbox(messages: DataFrame) -> DataFrame:
    """One row per user and partner: messages sent and received, those still unanswered, and the latest one.

    Messages are ordered by time, then id. Messages to oneself and those without an author or receiver don't count.
    Each direction of a conversation is summed up before the shuffle and no history is sorted, so two people who
    exchange most of all messages cost one row per task. A received message is unanswered if it comes after the latest
    one in the other direction; adaptive execution splits that join where a pair is frequent.
    """
    exchanged = messages.where("author <> receiver")
    moment = F.struct("creation_time", "id")
    direction = exchanged.groupBy("author", "receiver").agg(
        F.count("*").alias("n"), F.max(F.struct("creation_time", "id", "author", "text")).alias("last")
    )
    answers = exchanged.groupBy(F.col("receiver").alias("author"), F.col("author").alias("receiver")).agg(F.max(moment).alias("answer"))
    waiting = (
        exchanged.select("author", "receiver", moment.alias("moment"))
        .join(answers, ["author", "receiver"], "left")
        .where("answer IS NULL OR moment > answer")
        .groupBy("author", "receiver")
        .agg(F.count("*").alias("unanswered"))
    )
    none = F.lit(0).cast("long")
    sent = direction.select(F.col("author").alias("email"), F.col("receiver").alias("partner"), F.col("n").alias("sent"), none.alias("received"), none.alias("unanswered"), "last")
    received = direction.join(waiting, ["author", "receiver"], "left").select(
        F.col("receiver").alias("email"), F.col("author").alias("partner"), none.alias("sent"), F.col("n").alias("received"), F.coalesce("unanswered", none).alias("unanswered"), "last"
    )
    both = sent.unionByName(received).groupBy("email", "partner").agg(*(F.sum(c).alias(c) for c in ("sent", "received", "unanswered")), F.max("last").alias("last"))
    return both.select(
        "email", "partner", "sent", "received", "unanswered",
        F.col("last.id").alias("last_id"), F.col("last.creation_time").alias("last_time"), F.col("last.author").alias("last_author"), F.col("last.text").alias("last_text"),
    )
