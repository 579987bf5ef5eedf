"""Counts that describe a document's text, taken for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from townsquare.llm import texts

#: Frequent short words of the languages told apart (English, French, German, Spanish).
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or his from at which "
    "le la les de des et en un une du que qui dans pour par sur est au ne pas plus avec il elle "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch es an "
    "el los las y del se por con para una su al lo como más pero sus o este"
).split()

#: Character classes by UTF-8 lead byte; continuation bytes count as no character.
CLASSES = ("lower", "upper", "digit", "stop", "mark", "symbol", "other", "latin", "script")
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines")
SCHEMA = ", ".join(f"{name} long" for name in COUNTS) + ", char_classes array<int>, common_words array<int>"


def _class_of_bytes() -> np.ndarray:
    table = np.full(256, CLASSES.index("other"), np.int64)
    for name, members in (
        ("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)), ("stop", b".,;:?'\"()-"),
        ("mark", b"!"), ("symbol", SYMBOLS), ("latin", range(0xC2, 0xD0)), ("script", range(0xD0, 0xF5)),
    ):
        table[list(members)] = CLASSES.index(name)
    table[texts.SPACE] = table[0x80:0xC0] = len(CLASSES)
    return table


CLASS = _class_of_bytes()
SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _word_hashes(words: list[str]) -> np.ndarray:
    chunk = next(texts.chunks(pa.array(words)))
    return chunk.hashes(chunk.starts, chunk.ends)


def seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its document hold an equal one earlier, and does it hold an equal one at all?"""
    keys = texts.mix(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return earlier, repeated


def describe(chunk: texts.Chunk, common: np.ndarray, common_order: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of COUNTS and both histograms for each document of a chunk."""
    data, docs = chunk.data, len(chunk)
    inside = ~texts.SPACE[data]
    starts, ends = chunk.runs(inside)
    owner = chunk.owner(starts)
    hashes = chunk.hashes(starts, ends)
    characters = np.cumsum((data & 0xC0) != 0x80)
    word_chars = characters[ends - 1] - characters[starts] + 1

    breaks = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], breaks[:-1] + 1])
    words_before = np.concatenate([[0], np.cumsum(inside)])
    filled = words_before[breaks] > words_before[line_starts]
    line_starts, line_ends = line_starts[filled], breaks[filled]
    line_owner = chunk.owner(line_starts)
    repeated_line, _ = seen_before(line_owner, chunk.hashes(line_starts, line_ends))

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        whole = owner[2:] == owner[:-2]
        windows = (hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(5) + hashes[2:]
        found = np.zeros(len(windows), bool)
        found[whole] = seen_before(owner[:-2][whole], windows[whole])[1]
        for shift in range(3):
            covered[shift : len(hashes) - 2 + shift] |= found
    earlier_word, _ = seen_before(owner, hashes)

    lowered = chunk.hashes(starts, ends, texts.lower_ascii(data))
    at = np.minimum(np.searchsorted(common, lowered), len(common) - 1)
    is_common = common[at] == lowered
    classes = CLASS[data]
    used = np.flatnonzero(classes < len(CLASSES))
    symbols = np.flatnonzero(SYMBOL[data])
    return {
        "n_words": chunk.per_document(owner),
        "word_chars": chunk.per_document(owner, word_chars),
        "n_symbols": chunk.per_document(chunk.owner(symbols)),
        "n_dup_lines": chunk.per_document(line_owner, repeated_line),
        "n_repeat_words": chunk.per_document(owner, covered),
        "n_distinct_words": chunk.per_document(owner, ~earlier_word),
        "n_lines": chunk.per_document(line_owner),
        "char_classes": np.bincount(chunk.owner(used) * len(CLASSES) + classes[used], minlength=docs * len(CLASSES)),
        "common_words": np.bincount(owner[is_common] * len(common) + common_order[at[is_common]], minlength=docs * len(common)),
    }


def profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_type: str = "long") -> DataFrame:
    """One row per document: doc_id and the counts of SCHEMA; a null or empty text has zeros.

    The id may be of another type, such as a struct with further columns to carry along.

    Words are what white space separates. n_dup_lines counts lines with a word that equal an
    earlier line; n_repeat_words counts words in three-word windows that occur twice or more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes(COMMON_WORDS)
        order = np.argsort(hashes)
        for batch in batches:
            for chunk in texts.chunks(batch["text"]):
                found = describe(chunk, hashes[order], order)
                columns = [batch["doc_id"].slice(chunk.first, len(chunk))]
                columns += [pa.array(found[name].astype(np.int64)) for name in COUNTS]
                for name, width in (("char_classes", len(CLASSES)), ("common_words", len(COMMON_WORDS))):
                    offsets = pa.array(np.arange(len(chunk) + 1, dtype=np.int32) * width)
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(found[name].astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "char_classes", "common_words"])

    return texts.documents(docs, id_col, text_col).mapInArrow(count, f"doc_id {key_type}, {SCHEMA}")
