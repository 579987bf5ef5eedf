"""Whole batches of texts as byte arrays: words, their hashes and per-document sums without a Python loop over words.

The operators that count or hash words call these helpers inside Arrow batches. Hashes are the
same in every process, so results from different executors can be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from townsquare.sources import fs

#: Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

#: White space that separates words: space and U+0009 to U+000D.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, a null text as the empty one; other columns can't clash."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Writes rows to a new folder that all executors share and reads them back, so that they are computed once."""
    folder = fs.run_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def held_out(id_column: Column) -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def _power(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, CHUNK_BYTES + 4096)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@dataclass
class Chunk:
    """Consecutive documents of a batch: `data` holds their UTF-8 bytes, each followed by a line feed."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The document, counted from 0 in this chunk, that each byte position belongs to."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def per_document(self, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, weights, minlength=len(self))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs where `inside` holds; a line feed must not be inside."""
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
        return edges[0::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        data = self.data if data is None else data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """A batch's texts in chunks of about CHUNK_BYTES, so that the arrays stay in the processor's cache."""
    encoded = [text.encode() for text in texts.to_pylist()]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) < CHUNK_BYTES):
            size += len(encoded[last]) + 1
            last += 1
        part = encoded[first:last]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        yield Chunk(first, np.frombuffer(b"\n".join(part) + b"\n", np.uint8), starts, starts + lengths)
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def shared(blob: bytes, make, _made: dict = {}):
    """What `make` builds from a broadcast file's bytes, built once in each Python worker."""
    key = (make, hash(blob))
    if key not in _made:
        _made.clear()
        _made[key] = make(blob)
    return _made[key]
