"""Near-duplicate detection: MinHash with tensored banding, then exact comparison of shingle sets.

Banding needs many hash tables to miss nothing. Here two small collections of MinHash pairs are
computed, and each table's key combines one pair of either: 40 MinHash values give the keys of 100
tables, which would take 400 values otherwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from townsquare.llm import texts
from townsquare.llm.components import components
from townsquare.llm.profile import seen_before

#: Words in a shingle unless a caller says otherwise, and the least similarity of linked documents in percent.
SHINGLE_WORDS, SIMILAR = 5, 80
#: Each of the two collections has so many keys of so many MinHash values. Of pairs at 80 % a share
#: of 2 * (1 - 0.8**2)**10, less than one in 10,000, has no table in common.
KEYS, VALUES = 10, 2
#: Documents compared with each other in one task are at most twice as many.
BLOCK_DOCUMENTS = 2000

#: set_hash: a 128-bit digest of the whole set.
SKETCH = "doc_id long, n_shingles long, set_hash binary, left array<long>, right array<long>"


def shingles(chunk: texts.Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each document's shingles of `width` words, and the document of each; whole sequences where words are few."""
    data = texts.lower_ascii(chunk.data)
    starts, ends = chunk.runs(~texts.SPACE[data])
    words, owner = chunk.hashes(starts, ends, data), chunk.owner(starts)
    counts = chunk.per_document(owner)
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[owner]
    size = np.minimum(counts[owner], width)
    begins = place <= counts[owner] - size
    at = np.flatnonzero(begins)
    joined = size[at].astype(np.uint64)
    for n in range(width):
        word = words[np.minimum(at + n, len(words) - 1)]
        joined = np.where(n < size[at], texts.mix(joined * np.uint64(0x9E3779B97F4A7C15) + word), joined)
    fresh = ~seen_before(owner[at], joined)[0]
    return joined[fresh], owner[at][fresh]


def _keys(hashes: np.ndarray, firsts: np.ndarray, collection: int) -> np.ndarray:
    """KEYS keys for each document: hashes of VALUES minima under different permutations."""
    constants = texts.mix(np.arange(1, 2 * KEYS * VALUES + 1, dtype=np.uint64) + np.uint64(1000 * collection))
    keys = []
    for key in range(KEYS):
        joined = np.full(len(firsts), key, np.uint64)
        for value in range(VALUES):
            n = 2 * (key * VALUES + value)
            permuted = (hashes ^ constants[n]) * (constants[n + 1] | np.uint64(1))
            joined = texts.mix(joined * np.uint64(31) + np.minimum.reduceat(permuted ^ (permuted >> np.uint64(32)), firsts))
        keys.append(joined)
    return np.stack(keys, axis=1)


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Rows of SKETCH; a document without words has no keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch["text"]):
                hashes, owner = shingles(chunk, width)
                counts = chunk.per_document(owner)
                filled = np.flatnonzero(counts)
                firsts = (np.cumsum(counts) - counts)[filled]
                sets = np.split(hashes, np.cumsum(counts)[:-1])
                digests = [hashlib.blake2b(np.sort(part), digest_size=16).digest() for part in sets]
                columns = [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(counts.astype(np.int64))]
                offsets = pa.array((np.cumsum(np.append(0, counts > 0)) * KEYS).astype(np.int32))
                lists = []
                for collection in range(2):
                    keys = _keys(hashes, firsts, collection) if len(filled) else np.empty(0, np.uint64)
                    lists.append(pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.binary()), *lists], [f.split()[0] for f in SKETCH.split(", ")])

    return texts.documents(docs, id_col, text_col).mapInArrow(sketch, SKETCH)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of documents given as (doc_id, text): the sorted 64-bit hashes as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch["text"]):
                hashes, owner = shingles(chunk, width)
                parts = np.split(hashes, np.cumsum(chunk.per_document(owner))[:-1])
                packed = pa.array([np.sort(part).tobytes() for part in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(chunk.first, len(chunk)), packed], ["doc_id", "shingles"])

    return docs.mapInArrow(pack, "doc_id long, shingles binary")


def candidates(sketched: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all documents sharing a table's key: each with the smallest of them.

    A key combined from two collections can only be shared where both its parts are, so parts that
    one document has alone are dropped before they are combined.
    """
    part = lambda side: sketched.select("doc_id", F.posexplode(side).alias("n", "value"), F.lit(side).alias("side"))
    parts = part("left").unionByName(part("right"))
    shared = parts.groupBy("side", "n", "value").agg(F.count("*").alias("users")).where("users > 1").drop("users")
    parts = parts.join(shared, ["side", "n", "value"])
    by_document = parts.groupBy("doc_id").agg(
        *(F.collect_list(F.when(F.col("side") == side, F.xxhash64("n", "value"))).alias(side) for side in ("left", "right"))
    )  # at most KEYS in each
    tables = by_document.select("doc_id", F.explode("left").alias("key"), "right").select("doc_id", "key", F.explode("right").alias("other"))
    tables = tables.select("doc_id", F.xxhash64("key", "other").alias("key"))
    centres = tables.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("users")).where("users > 1").drop("users")
    return tables.join(centres, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()


def linked(frame: pd.DataFrame) -> pd.DataFrame:
    """Edges that connect the documents of a block whose shingle sets are similar enough.

    All pairs are decided by their exact similarity, from an index of the block's shingles; a link
    that joins nothing new isn't returned.
    """
    frame = frame.drop_duplicates("doc_id")
    ids, sets = frame["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    _, shingle = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    by_shingle = np.argsort(shingle, kind="stable")
    users = owner[by_shingle]  # ascending within a shingle, since the sort is stable
    first = np.searchsorted(shingle[by_shingle], np.arange(shingle.max() + 2))
    ends = np.cumsum(sizes)
    label, edges = np.arange(len(ids)), []
    for n in range(1, len(ids)):
        own = shingle[ends[n] - sizes[n] : ends[n]]
        lengths = first[own + 1] - first[own]
        stops = np.cumsum(lengths)
        found = users[np.arange(stops[-1]) + np.repeat(first[own] - stops + lengths, lengths)]
        common = np.bincount(found, minlength=len(ids))[:n]
        near = np.flatnonzero(100 * common >= SIMILAR * (sizes[:n] + sizes[n] - common))
        for root in np.unique(label[near]):
            if root != label[n]:
                edges.append((ids[n], ids[near[label[near] == root][0]]))
                label[label == root] = label[n]
    return pd.DataFrame(edges, columns=["a", "b"], dtype=np.int64)


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable by links), kept.

    Documents are linked if SIMILAR percent of their joint shingles are common. Those with equal
    sets, told by a digest of the whole set, are represented by one of them. Candidates from the tables form groups; inside a group all
    pairs are compared exactly, a large group block against block. A document without words is
    linked with nothing. Rows without an id are left out of the comparison and kept.
    """
    spark = docs.sparkSession
    sketched = texts.stored(spark, sketches(docs, id_col, text_col, shingle_words), "sketches")
    filled = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "set_hash"]
    chosen = filled.groupBy(*same).agg(F.min("doc_id").alias("chosen"))
    distinct = filled.join(chosen, same).where("doc_id = chosen").dropDuplicates(["doc_id"])

    grouped = texts.stored(spark, components(candidates(distinct), "candidate-groups"), "candidate-groups")
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    placed = grouped.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Block x meets block y in the cell (smaller, larger), so each pair of documents meets.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sets = shingle_sets(texts.documents(docs, id_col, text_col).join(grouped.select(F.col("id").alias("doc_id")), "doc_id"), shingle_words)
    cells = sets.join(placed.withColumnRenamed("id", "doc_id"), "doc_id").select("doc_id", "shingles", "component", "block", others)
    cells = cells.select("doc_id", "shingles", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    links = cells.groupBy("component", "x", "y").applyInPandas(linked, "a long, b long")
    found = components(links, "near-groups")

    root = F.coalesce("component", "chosen", "doc_id")
    return (
        sketched.join(chosen, same, "left")
        .join(found, F.col("chosen") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), root).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Groups all documents of a table folder by shingles of four words."""
    return groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)
