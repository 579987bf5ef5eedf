"""Ranking users by the likes that their posts get from other users (PageRank with weighted links)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.sources import fs

DAMPING = 0.85
#: Largest relative error of any user's value.
TOLERANCE = 2e-4
#: Steps computed in one job before they are written and judged.
STEPS = 6

LINKS = "source string, target string, likes long"


def links(users: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """``(source, target, likes)``: how many posts by another user each user liked, likes counted one by one.

    Likes are added up per user and post first, so a viral post or a busy author costs one number per task and liker.
    """
    known = users.select(F.col("email").alias("target")).distinct()
    given = likes.where("author IS NOT NULL").groupBy(F.col("author").alias("source"), "post_id").count()
    written = posts.select(F.col("id").alias("post_id"), F.col("author").alias("target"))
    pairs = given.join(written, "post_id").where("source <> target").groupBy("source", "target").agg(F.sum("count").alias("likes"))
    return pairs.join(known, "target", "left_semi").join(known.withColumnRenamed("target", "source"), "source", "left_semi").select("source", "target", "likes")


def step(state: DataFrame, shares: DataFrame) -> DataFrame:
    """Pass on each user's latest addition along the links; ``state`` is (user, total, added, before).

    Old totals and new additions meet in one aggregation, so a step costs one join and one shuffle.
    """
    zero = F.lit(0.0)
    passed = state.where("added > 0").join(shares, state.user == shares.source)
    passed = passed.select(F.col("target").alias("user"), zero.alias("total"), (F.col("added") * F.col("share")).alias("added"), zero.alias("before"))
    kept = state.select("user", "total", zero.alias("added"), F.col("added").alias("before"))
    sums = kept.unionAll(passed).groupBy("user").agg(*[F.sum(c).alias(c) for c in ("total", "added", "before")])
    return sums.select("user", (F.col("total") + F.col("added")).alias("total"), "added", "before")


def influence(users: DataFrame, posts: DataFrame, likes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(email, fans, influence)`` of every user; influence adds up to 1.

    What users without outgoing links pass on goes to everybody alike, so it changes all values by one factor, and
    the ranks are the sum of a series, scaled to 1: each term is what the one before passes on along the links. All terms
    are positive. Once every user's term is between p and q times the one before, so are all later ones, and the rest of
    the series is between p / (1 - p) and q / (1 - q) times the latest term. The sum ends when half the distance of these
    bounds is below the tolerance, and their middle stands for the rest. The bounds meet long before the terms vanish.

    Each few terms are written to the checkpoint folder, so neither the plan nor the loss of an executor grows with them.
    Users are numbered first, since links and terms are shuffled in every step and numbers are shorter than emails.
    """
    spark = users.sparkSession
    folder = fs.run_folder(spark, "influence")
    links(users, posts, likes).write.parquet(f"{folder}/links")
    pairs = spark.read.schema(LINKS).parquet(f"{folder}/links")
    sums = pairs.groupBy("source").agg(F.sum("likes").alias("given"))
    users.select("email").distinct().withColumn("user", F.monotonically_increasing_id()).write.parquet(f"{folder}/users")
    numbers = spark.read.schema("email string, user long").parquet(f"{folder}/users")
    numbered = pairs.join(sums, "source").join(numbers.toDF("source", "giver"), "source").join(numbers.toDF("target", "getter"), "target")
    share = (DAMPING * F.col("likes") / F.col("given")).alias("share")
    numbered.select(F.col("giver").alias("source"), F.col("getter").alias("target"), share).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    one = F.lit(1.0)
    state = numbers.select("user", one.alias("total"), one.alias("added"), one.alias("before"))
    number = 0
    while True:
        for _ in range(STEPS):
            state = step(state, shares)
        state.write.parquet(f"{folder}/terms-{number}")
        state = spark.read.parquet(f"{folder}/terms-{number}")
        ratio = F.when(F.col("before") > 0, F.col("added") / F.col("before"))
        p, q, latest = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("added") / F.col("total"))).first()
        if not latest:
            rest = 0.0
            break
        if q < 1:
            low, high = p / (1 - p), q / (1 - q)
            if latest * (high - low) / 2 <= tolerance:
                rest = (low + high) / 2
                break
        number += 1
    whole = F.col("total") + rest * F.col("added")
    everything = state.agg(F.sum(whole)).first()[0]
    fans = pairs.groupBy(F.col("target").alias("email")).agg(F.count("*").alias("fans"))
    named = state.join(numbers, "user").join(fans, "email", "left")
    return named.select("email", F.coalesce("fans", F.lit(0)).alias("fans"), (whole / F.lit(everything or 1.0)).alias("influence"))
