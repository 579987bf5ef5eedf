"""Importance resampling: draws the documents that look most like a target collection.

Each document's words and word pairs are hashed into buckets. A bucket's gain says how much more frequent
it is in the target than in the documents, and the mean gain of a document, with random noise
(Gumbel), is its score. The highest scores are a random sample without replacement, weighted by importance.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from townsquare.llm import texts
from townsquare.llm.sums import array_sums, as_batch

BUCKETS = 10_000
#: Documents with fewer words aren't drawn.
MIN_WORDS = 20
#: Share of the other documents that is drawn, in percent.
PERCENT = 25
SEED = 7
#: Buckets that are added up together; ranges of buckets are added up side by side.
RANGE_BUCKETS = 1000
#: Thresholds counted in one job, which narrows the search by this factor plus one.
THRESHOLDS = 15

SCORED = "doc_id long, n_words long, n_features long, weight long, score long"

#: Digits, letters a-z and every byte of a non-ASCII character.
WORD_BYTES = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Longer words are hashed one by one.
SHORT_WORD = 48
_ONES = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    """CRC-32 of each byte value, as the register changes."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(0xEDB88320), state >> 1)
    return state


TABLE = _crc_table()


def _step(state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return TABLE[(state ^ byte) & np.uint32(0xFF)] ^ (state >> np.uint32(8))


def _zero_steps() -> np.ndarray:
    """What 0 to SHORT_WORD zero bytes make of each of the register's four bytes."""
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHORT_WORD):
        steps.append(_step(steps[-1], 0))
    return np.array(steps)


ZEROS = _zero_steps()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of each word, and of each word in `pairs` with a space and the word after it.

    The checksum of joined strings follows from their own: it is linear, so the first string's part
    only has to pass as many zero bytes as the second string has.
    """
    lengths = ends - starts
    state = np.full(len(starts), _ONES)
    left = np.flatnonzero(lengths <= SHORT_WORD)
    for at in range(SHORT_WORD):
        left = left[lengths[left] > at]
        if not len(left):
            break
        state[left] = _step(state[left], data[starts[left] + at])
    for word in np.flatnonzero(lengths > SHORT_WORD):
        state[word] = zlib.crc32(data[starts[word] : ends[word]]) ^ 0xFFFFFFFF
    spaced, second = _step(state[pairs], 0x20), pairs + 1
    moved, size = spaced ^ _ONES, np.minimum(lengths[second], SHORT_WORD)
    joined = state[second].copy()
    for byte in range(4):
        joined ^= ZEROS[size, byte, (moved >> np.uint32(8 * byte)) & np.uint32(0xFF)]
    for n in np.flatnonzero(lengths[second] > SHORT_WORD):
        joined[n] = zlib.crc32(data[starts[second[n]] : ends[second[n]]], int(spaced[n] ^ _ONES)) ^ 0xFFFFFFFF
    return state ^ _ONES, joined ^ _ONES


def features(column: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of a batch of texts: its number of texts, their words, and each feature's text and bucket."""
    for chunk in texts.chunks(column):
        data = texts.lower_ascii(chunk.data)
        starts, ends = chunk.runs(WORD_BYTES[data])
        owner = chunk.owner(starts)
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        hashes = np.concatenate(checksums(data, starts, ends, pairs))
        yield len(chunk), chunk.per_document(owner), np.concatenate([owner, owner[pairs]]), hashes % np.uint32(buckets)


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a text column fall into each bucket; nothing else is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-buckets // RANGE_BUCKETS) * RANGE_BUCKETS, np.int64)
        for batch in batches:
            for *_, hashed in features(batch["text"], buckets):
                total += np.bincount(hashed, minlength=len(total))
        yield as_batch(dict(enumerate(total.reshape(-1, RANGE_BUCKETS))))

    parts = array_sums(rows.select("text").mapInArrow(count, "key int, values array<long>")).collect()
    found = [value for row in sorted(parts, key=lambda row: row.key) for value in row["values"]]
    return np.array(found or [0] * buckets, np.int64)[:buckets]


def gains(found: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the documents, rounded down."""
    size, all_found, all_target = len(found), float(found.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_found + size) / ((s + 1) * (all_target + size)))) for s, t in zip(found.tolist(), target.tolist())]
    )


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel variate that depends only on the seed and the id, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scored(docs: DataFrame, bucket_gains: np.ndarray, seed: int) -> DataFrame:
    """Rows of SCORED for documents with columns doc_id and text."""
    given = docs.sparkSession.sparkContext.broadcast(bucket_gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for size, n_words, owner, hashed in features(batch["text"], len(given.value)):
                n = np.bincount(owner, minlength=size)
                total = np.bincount(owner, given.value[hashed], minlength=size).astype(np.int64)
                words.append(n_words), counts.append(n), weights.append(total // np.maximum(n, 1))
            weight = np.concatenate(weights)
            noises = np.array([noise(doc_id, seed) for doc_id in batch["doc_id"].to_pylist()], np.int64)
            columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (np.concatenate(words), np.concatenate(counts), weight, weight + noises))]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCORED.split(", ")])

    return docs.mapInArrow(score, SCORED)


def threshold(rows: DataFrame, level: Column, wanted: int) -> int:
    """The largest value that at least `wanted` rows reach with their `level`, which isn't null.

    The range is narrowed by exact counts, one job for THRESHOLDS values at a time, so neither sorting nor
    a shuffle is needed.
    """
    levels = rows.select(level.alias("level"))
    low, high = levels.agg(F.min("level"), F.max("level")).first()
    while low < high:
        steps = min(THRESHOLDS, high - low)
        tried = [low + (high - low) * n // steps for n in range(1, steps + 1)]
        reached = levels.agg(*[F.count_if(F.col("level") >= value) for value in tried]).first()
        enough = sum(count >= wanted for count in reached)
        low, high = ([low] + tried)[enough], (tried + [high + 1])[enough] - 1
    return low


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with `rank`: 1, 2, 3 ... in the given order over the whole table.

    Rows are dealt to tasks by ranges of the order and numbered there; the sizes of the ranges before, one
    number per task, are then added.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = texts.stored(rows.sparkSession, sorted_rows.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part, at = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("part")).count()
    before = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return placed.withColumn("part", part).join(before, "part").withColumn("rank", F.col("before") + at + 1).drop("part", "before", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    seed: int = SEED,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Every document with n_words, n_features, weight and score, and its rank if it is drawn, else null.

    Drawn is the given share of the documents with MIN_WORDS words or more, highest scores first and, of
    equal scores, smallest ids. Rows without an id come last among equals. Rows that are equal in score
    and id are ranked in any order. A null or empty text has no features, weight 0, and is never drawn. With
    an empty target every gain comes from the documents alone.
    """
    rows = texts.documents(docs, id_col, text_col)
    found = bucket_counts(rows, buckets)
    wanted_like = bucket_counts(target.select(F.coalesce(target[target_col], F.lit("")).alias("text")), buckets)
    scores = texts.stored(docs.sparkSession, scored(rows, gains(found, wanted_like), seed), "importance-scores")
    eligible = F.col("n_words") >= MIN_WORDS
    candidates = scores.where(eligible)
    draws = percent * candidates.count() // 100
    if not draws:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    least = threshold(candidates, F.col("score"), draws)
    open_draws = draws - candidates.where(F.col("score") > least).count()
    # Of the rows at the threshold the smallest ids are drawn; ~id falls as the id rises.
    tie = F.bitwise_not(F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    last = threshold(candidates.where(F.col("score") == least), tie, open_draws)
    drawn = eligible & ((F.col("score") > least) | ((F.col("score") == least) & (tie >= last)))
    ranks = ranked(scores.where(drawn), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("rank") <= draws, F.col("rank"))
    return scores.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranks.withColumn("rank", rank))


def importance_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draws a quarter of a table folder's documents, weighted towards the texts of its benchmark table."""
    rows = resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
