"""Byte-pair encoding and decoding of document tables without running the merges.

The encoder takes the longest vocabulary entry at each position, found with an Aho-Corasick
automaton, and steps back where two neighbours could not stand side by side after the merges. The
result is exactly that of applying the merges in order, in time linear in the text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from townsquare.llm import texts

#: Unicode's white space. Python's own class has four more characters.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the byte-level vocabulary.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: The same for ASCII text, where the standard library's faster engine can do it.
ASCII_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
#: White space around a space, where cutting before that space would not be a cut of SPLIT.
JOINED_SPACE = re.compile(rf" (?<=[{WHITE}] )(?:[{WHITE}]|\Z)")
#: Entries of a word cache before it starts anew, which bounds a worker's memory.
CACHE_WORDS = 600_000

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def split(text: str) -> list[str]:
    """The pieces that are encoded one by one."""
    return (ASCII_SPLIT if text.isascii() else SPLIT).findall(text)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(rest)}


class Cache(dict):
    """A dictionary that computes what it lacks and starts anew when it is full."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Offsets:
    """Byte strings of all token ids laid end to end, so that many ids are turned into bytes at once."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        return self.data[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + lengths, lengths)].tobytes()


class Bpe:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, blob: bytes):
        spec = json.loads(blob)
        byte_of, vocab = printable_bytes(), spec["model"]["vocab"]
        raw = {token: bytes(byte_of[c] for c in token) for token in vocab if all(c in byte_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        strings = [b""] * size
        for token, value in raw.items():
            strings[vocab[token]] = value
        for token, number in self.special.items():
            strings[number] = token.encode()
        self.strings = strings
        self.bytes_table = Offsets(strings)
        self.decimals = Offsets([b"%d," % number for number in range(size)])

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        # Order of making: bytes first, then merges. halves: what a merged token was made from.
        self.order = {vocab[token]: -1 for token, value in raw.items() if len(value) == 1}
        self.halves, self.merged = {}, {}
        for rank, (left, right) in enumerate(pairs):
            whole, pair = vocab[left + right], (vocab[left], vocab[right])
            self.merged[pair] = rank
            if whole not in self.order:
                self.order[whole], self.halves[whole] = rank, pair
        self.sizes = [len(value) for value in strings]
        self.automaton = ahocorasick.Automaton()
        for token in self.order:
            self.automaton.add_word(strings[token].decode("latin-1"), token)
        # shorter: the longest token that a token begins with.
        self.shorter = [-1] * size
        for token in self.order:
            value = strings[token].decode("latin-1")
            self.shorter[token] = next((self.automaton.get(value[:n]) for n in range(len(value) - 1, 0, -1) if value[:n] in self.automaton), -1)
        self.automaton.make_automaton()
        self.fits = Cache(self.compatible)
        self.words = Cache(lambda word: np.array(self.encode_word(word.encode()), np.int32).tobytes())
        self.spaced = Cache(lambda rest: b"".join(map(self.words.__getitem__, split(" " + rest))))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Whether both tokens survive the merges when they stand side by side.

        Undoing merges from the latest to the earliest on either side of the border, no pair that
        touches there may have a merge that would have come before the one undone.
        """
        left, right = pair
        limit = len(self.merged)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            # Of equal merges the left one is done first, so the right one is undone first.
            made_left, made_right = self.order[left], self.order[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            else:
                limit, right = made_right + 1, self.halves[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one split of the text: longest match first, shorter ones where neighbours don't fit."""
        size, sizes, shorter, fits = len(word), self.sizes, self.shorter, self.fits
        longest = [-1] * size
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token  # of matches with one start, the longest ends last
        # A position from which no way on was found is never tried again, so time stays linear.
        alive = [True] * (size + 1)
        out, at, last, token = [], 0, -1, longest[0]
        while True:
            while token >= 0 and not (alive[at + sizes[token]] and (last < 0 or fits[last, token])):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += sizes[token]
                if at == size:
                    return out
                last, token = token, longest[at]
            else:
                alive[at] = False
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Special tokens written out in the text become their ids."""
        parts = self.split_special.split(text) if self.split_special else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], np.int32).tobytes())
            elif JOINED_SPACE.search(part):
                found.extend(map(self.words.__getitem__, split(part)))
            else:
                # Before any other space a new word begins, so whole space-separated words can be looked up.
                first, *rest = part.split(" ")
                found.extend(map(self.words.__getitem__, split(first)))
                found.extend(map(self.spaced.__getitem__, rest))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return self.bytes_table.join(ids).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its token ids (`ids`, an array), in any order.

    A null or empty text has no ids. The vocabulary file is read once, by the caller's process.
    """
    blob = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = texts.shared(blob.value, Bpe)
        for batch in batches:
            ids = [bpe.encode(text) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    return texts.documents(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes each document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the decimal ids joined by commas and of the decoded text, in lower-case
    hex. A null or empty text has no tokens and the digests of the empty string.
    """
    blob = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = texts.shared(blob.value, Bpe)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch["text"].to_pylist():
                ids = bpe.encode(text)
                counts.append(len(ids))
                ids_digests.append(sha(bpe.decimals.join(ids)[:-1]))
                text_digests.append(sha(bpe.decode(ids).encode()))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts.documents(docs, id_col, text_col).mapInArrow(digest, ENCODED)


def bpe_round_trip(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes all documents of a table folder with the byte-level vocabulary."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(spark.read.parquet(f"{tables}/documents.parquet"), path)
