"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence. Pieces are dealt to shards, and each shard is
packed by several islands: populations that evolve apart and then exchange their best packings.
Sequences left half empty are packed once more across shards.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from townsquare.llm import texts

SEQUENCE_TOKENS = 2048
#: The id that ends each document.
END_ID = 0
#: Pieces in a shard, on average.
SHARD_PIECES = 4000
ISLANDS, POPULATION, GENERATIONS = 2, 4, 8
#: Sequences with less in them than this share are packed again across shards.
WELL_FILLED = 0.995
#: Entries of a word cache before it starts anew, which bounds a worker's memory.
CACHE_WORDS = 1_000_000

#: How the vocabulary marks a token that ends a word, and the new words encoded as one line.
WORD_END, LINE_WORDS = "</w>", 64

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: What Python takes for white space and the tokenizer doesn't.
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")
#: Marks that the tokenizer splits from the letters before them. The apostrophe isn't one: it can begin a suffix.
PUNCTUATION = ",.;:!?#$%&*)"


def plain(word: str) -> bool:
    """Whether a word is only letters that stay letters in lower case, so that the tokenizer never splits it first."""
    return word.isalpha() and (word.isascii() or max(word) <= "\xff")


def lowered(text: str) -> str:
    """The text in lower case where that makes no difference to the tokenizer; it does to the number of distinct words."""
    if "<|" in text:  # special tokens
        return text
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:  # other letters may change in number or be composed first
        return text
    return text.lower()


class WordTokenizer:
    """A tokenizer that drops white space, applied once to each distinct word."""

    def __init__(self, blob: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(blob.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True

    def learn(self, words: set[str]) -> None:
        """Encodes new words. Plain ones go many at a time, and their ids are told apart by the tokens that end a word."""
        letters = [word for word in words if plain(word)]
        lines = [" ".join(letters[at : at + LINE_WORDS]) for at in range(0, len(letters), LINE_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([number for line in encoded for number in line.ids], "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        data = ids.tobytes()
        self.known.update((word, data[start:end]) for word, start, end in zip(letters, [0, *ends][: len(ends)], ends, strict=True))
        others = list(words.difference(letters))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(others, encoded, strict=True))

    def encode(self, batch: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for at in range(0, len(batch), 256):
            cased = map(lowered, batch[at : at + 256])
            words = [[text] if not SEPARATORS.isdisjoint(text) else text.split() for text in cased]
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            missing = set().union(*words).difference(self.known)
            # Letters and the punctuation behind them are encoded apart, so only the letters need be new.
            stems = {word: word.rstrip(PUNCTUATION) for word in missing if word[-1] in PUNCTUATION}
            marked = {word: (stem, word[len(stem) :]) for word, stem in stems.items() if plain(stem)}
            self.learn(missing.difference(marked).union(*marked.values()).difference(self.known))
            self.known.update((word, self.known[stem] + self.known[marks]) for word, (stem, marks) in marked.items())
            for text in words:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, text)), "<u4")


def pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of PIECE: each document's ids and END_ID, cut where they exceed a sequence. A null text is empty."""
    blob = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = texts.shared(blob.value, WordTokenizer)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for number, ids in enumerate(tokenizer.encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for n, at in enumerate(range(0, len(ids), SEQUENCE_TOKENS)):
                    part = ids[at : at + SEQUENCE_TOKENS]
                    row.append(number), piece.append(n), start.append(at), length.append(len(part)), crc.append(zlib.crc32(part))
            columns = [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PIECE.split(", ")])

    return texts.documents(docs, id_col, text_col).mapInArrow(cut, PIECE)


def best_fit(bins: list[list[int]], room: list[int], items: list[int], sizes: list[int]) -> None:
    """Puts items, largest first, where they leave the least room, opening bins as needed."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for number, free in enumerate(room):
        by_room.setdefault(free, []).append(number)
        rooms |= 1 << free
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
            bins[number].append(item)
        else:
            free, number = SEQUENCE_TOKENS, len(bins)
            bins.append([item])
            room.append(0)
        room[number] = left = free - size
        if not by_room.get(left):
            by_room[left] = []
            rooms |= 1 << left
        by_room[left].append(number)


def fitness(bins: list[list[int]], sizes: list[int]) -> tuple[int, float]:
    """Fewer bins first, then more unequal filling, which leaves room that can be used."""
    return -len(bins), sum((sum(sizes[i] for i in b) / SEQUENCE_TOKENS) ** 2 for b in bins)


def cross(mother: list[list[int]], father: list[list[int]], sizes: list[int], chance: random.Random) -> list[list[int]]:
    """Injects whole well-filled bins of one packing into another and packs what they displace anew."""
    filled = lambda b: sum(sizes[i] for i in b)
    best = sorted(father, key=filled, reverse=True)[: max(1, len(father) // 2)]
    injected = [b for b in best if chance.random() < 0.5] or best[:1]
    taken = {i for b in injected for i in b}
    bins, displaced = [list(b) for b in injected], []
    for b in mother:
        # Bins with an injected piece go, and so do some loosely filled ones.
        if taken.isdisjoint(b) and (filled(b) >= WELL_FILLED * SEQUENCE_TOKENS or chance.random() < 0.3):
            bins.append(list(b))
        else:
            displaced.extend(i for i in b if i not in taken)
    best_fit(bins, [SEQUENCE_TOKENS - filled(b) for b in bins], displaced, sizes)
    return bins


def evolve(sizes: list[int], elites: list[list[list[int]]], seed: int) -> list[list[int]]:
    """The best packing after some generations; a child replaces the worst parent if it is better."""
    chance = random.Random(seed)
    population = list(elites)
    while len(population) < POPULATION:
        bins: list[list[int]] = []
        first = [] if not population else [i for i in range(len(sizes)) if chance.random() < 0.3]
        best_fit(bins, [], first, sizes)
        rest = set(range(len(sizes))).difference(first)
        best_fit(bins, [SEQUENCE_TOKENS - sum(sizes[i] for i in b) for b in bins], sorted(rest), sizes)
        population.append(bins)
    ranked = sorted(((fitness(b, sizes), n, b) for n, b in enumerate(population)), reverse=True)
    fewest = -(-sum(sizes) // SEQUENCE_TOKENS)
    for generation in range(GENERATIONS * POPULATION):
        if len(ranked[0][2]) <= fewest:
            break
        mother, father = chance.sample(ranked, 2)
        child = cross(mother[2], father[2], sizes, chance)
        ranked = sorted([*ranked[:-1], max(ranked[-1], (fitness(child, sizes), POPULATION + generation, child))], reverse=True)
    return ranked[0][2]


def run_islands(rows: DataFrame, shards: int, islands: int, first_shard: int) -> DataFrame:
    """Packs rows of PIECE shard by shard: adds sequence_id, `room` (what its sequence has left) and offset."""
    key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)) + first_shard
    dealt = rows.withColumns({"shard": key, "sequence_id": F.lit(-1).cast("long"), "room": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    dealt = dealt.withColumns({"island": F.explode(F.sequence(F.lit(0), F.lit(islands - 1))), "origin": F.lit(-1)})

    def epoch(frame: pd.DataFrame) -> pd.DataFrame:
        """Evolves from the packings that arrived, if any; each `origin` is the island one came from."""
        island, shard = int(frame["island"].iloc[0]), int(frame["shard"].iloc[0])
        frame = frame.sort_values(["doc_id", "piece"], kind="stable")
        groups = [g for _, g in frame.groupby("origin")]
        own = groups[0].reset_index(drop=True)
        sizes = own["length"].tolist()
        elites = []
        for group in groups if own["origin"].iloc[0] >= 0 else []:
            elites.append([list(b) for b in group.reset_index(drop=True).groupby("sequence_id").indices.values()])
        bins = evolve(sizes, elites, shard * 1000 + island)
        numbers, offsets, room = np.empty(len(own), np.int64), np.empty(len(own), np.int64), np.empty(len(own), np.int64)
        for number, members in enumerate(bins):
            members = sorted(members)
            lengths = np.array([sizes[i] for i in members])
            numbers[members] = (shard << 24) + number
            offsets[members] = np.cumsum(lengths) - lengths
            room[members] = SEQUENCE_TOKENS - lengths.sum()
        return own.assign(sequence_id=numbers, offset=offsets, room=room, origin=island)

    packed = dealt.groupBy("shard", "island").applyInPandas(epoch, dealt.schema)
    if islands > 1:
        # Each island keeps its best packing and sends it to the next one.
        sent = F.array(F.col("island"), (F.col("island") + 1) % islands)
        packed = packed.withColumn("island", F.explode(sent)).groupBy("shard", "island").applyInPandas(epoch, dealt.schema)
        packed = texts.stored(rows.sparkSession, packed, "packed-islands")
        used = packed.groupBy("shard", "island").agg(F.count_distinct("sequence_id").alias("n"))
        best = used.groupBy("shard").agg(F.min(F.struct("n", "island")).alias("best")).select("shard", "best.island")
        packed = packed.join(best, ["shard", "island"])
    return packed.drop("shard", "island", "origin")


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of PIECE with sequence_id and offset: where each piece lies in which training sequence.

    Every document is in the result, whatever its length; an empty one is its END_ID alone.
    Repeated ids keep all their rows.
    """
    spark = docs.sparkSession
    rows = texts.stored(spark, pieces(docs, vocabulary, id_col, text_col), "pieces")
    shards = max(1, round(rows.count() / SHARD_PIECES))
    first = texts.stored(spark, run_islands(rows, shards, ISLANDS, 0), "packed")
    loose = F.col("room") > (1 - WELL_FILLED) * SEQUENCE_TOKENS
    left = first.where(loose).drop("sequence_id", "room", "offset")
    again = run_islands(left, max(1, round(left.count() / SHARD_PIECES)), 1, shards)
    return first.where(~loose).unionByName(again).drop("room")


def pack_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Packs all documents of a table folder."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), path)
