"""Token ids of a document table in ORC files, in the order of the documents' ids.

ORC suits token ids: runs of integers are packed into the bits they need, stripes can be read side by side, and
row indexes and Bloom filters on doc_id let a reader skip what can't hold the documents it wants. A second,
small table tells where each file's tokens begin in the whole sequence.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from townsquare.llm import texts
from townsquare.llm.bpe import JOINED_SPACE, WHITE, printable_bytes
from townsquare.sources import fs

#: The id that ends each document.
END_ID = 0
#: Words encoded as one line, and bytes of text handled at once; a longer document is handled alone.
LINE_WORDS, STEP_BYTES = 64, 16 << 20

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

#: part: number of the file; before: tokens of the file's documents before this one.
TOKENS = "doc_id long, part int, before long, n_tokens long, ids array<int>"
PARTS = "part int, n_documents long, n_tokens long, start long"

#: A space that stands alone between other characters. The vocabulary's split always begins a new word there.
LONE_SPACE = re.compile(rf"(?<![{WHITE}]) (?![{WHITE}]|\Z)")
#: Latin, Greek, Cyrillic, Hebrew, Arabic, Chinese and Korean letters.
#: The split also ends a word where a run of them meets another ASCII character.
LETTERS = (
    "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u052f"
    "\u038e-\u03a1\u03a3-\u03f5\u0388-\u038a\u0386\u038c\u05d0-\u05ea\u0620-\u064a\u4e00-\u9fa5\uac00-\ud7a3"
)
LETTERS_END = rf"^( ?[{LETTERS}]+)([^A-Za-z\x{{80}}-\x{{10ffff}}])"
SPACED_LETTERS = rf"^ [{LETTERS}]+$"
#: Control and private characters, one of which marks the cuts in texts that don't have it.
MARKS = [*range(9), *range(0xE000, 0xF900), *range(0xF0000, 0x10FFFE)]


def lists(data: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(data))


def joined(ids: pa.ListArray, groups: pa.ListArray, coded: pa.DictionaryArray) -> pa.ListArray:
    """The ids of each group's pieces one after another; `coded` has the groups' pieces as numbers of `ids`."""
    found = ids.take(coded.indices)
    return pa.ListArray.from_arrays(found.offsets.take(groups.offsets), found.values)


class PieceTokenizer:
    """The tokenizers library's ids of whole texts, with each distinct piece of many texts given to the library once.

    Texts are cut only where the vocabulary's split cuts them too, so the pieces' ids make up the text's.
    """

    def __init__(self, blob: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer, self.merger = (Tokenizer.from_str(blob.decode()) for _ in range(2))
        for tokenizer in (self.tokenizer, self.merger):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Takes lines of words that are written in the vocabulary's characters for bytes.
        self.merger.pre_tokenizer = CharDelimiterSplit("\n")
        character = {byte: c for c, byte in printable_bytes().items()}
        self.characters = "".join("\n" if byte == 0x0A else character[byte] for byte in range(256))
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[number for token, number in vocabulary.items() if token.startswith(character[0x20])]] = True

    def has_special(self, pieces: pa.StringArray) -> pa.BooleanArray:
        found = pa.array(np.zeros(len(pieces), bool))
        for token in self.special:
            found = pc.or_(found, pc.match_substring(pieces, token))
        return found

    def marked(self, text: str, mark: str) -> str:
        """The text with a mark before each space at which a new word begins."""
        if any(token in text for token in self.special):
            return text
        return LONE_SPACE.sub(f"{mark} ", text) if JOINED_SPACE.search(text) else text.replace(" ", f"{mark} ")

    def merged(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of words that are a space and letters, many of them at a time."""
        bounds = pa.array(np.append(np.arange(0, len(words), LINE_WORDS), len(words)).astype(np.int32))
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, words), "\n").to_pylist()
        written = [codecs.charmap_decode(line.encode(), "strict", self.characters)[0] for line in lines]
        encoded = self.merger.encode_batch_fast(written, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in encoded)])
        return lists(ids, np.append(np.flatnonzero(self.begins_word[ids]), len(ids))[1:])

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        letters = pc.and_not(pc.match_substring_regex(pieces, SPACED_LETTERS), self.has_special(pieces))
        others = self.tokenizer.encode_batch_fast(pieces.filter(pc.invert(letters)).to_pylist(), add_special_tokens=False)
        ids = pa.concat_arrays([self.merged(pieces.filter(letters)), pa.array([e.ids for e in others], pa.list_(pa.int32()))])
        order = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")
        return ids.take(pa.array(np.argsort(order)))

    def encode(self, batch: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        mark = next(c for c in map(chr, MARKS) if not any(c in text for text in batch))
        texts_words = pc.split_pattern(pa.array([self.marked(text, mark) for text in batch], pa.string()), mark)
        words = texts_words.values.dictionary_encode()
        # Letters apart from the punctuation and line ends behind them are far fewer than both together.
        cut = pc.replace_substring_regex(words.dictionary, LETTERS_END, rf"\1{mark}\2")
        words_pieces = pc.split_pattern(pc.if_else(self.has_special(words.dictionary), words.dictionary, cut), mark)
        pieces = words_pieces.values.dictionary_encode()
        return joined(joined(self.encode_pieces(pieces.dictionary), words_pieces, pieces), texts_words, words)


def write_tokens(
    docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the token ids of all documents, each followed by `end_id`, to a new folder.

    `tokens/` has rows of TOKENS, ascending by doc_id within and across files, and `parts/` those of PARTS. A
    null or empty text has the end id only. Rows without an id come first; rows with one id follow each other in an
    order that depends on their texts only. An empty table gives empty folders.
    """
    spark = docs.sparkSession
    blob = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = texts.shared(blob.value, PieceTokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            steps = np.cumsum(pc.binary_length(whole["text"]).to_numpy(), dtype=np.int64) // STEP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(whole)]
            for at, end in zip(cuts, cuts[1:]):
                batch = whole.slice(at, end - at)
                ids = tokenizer.encode(batch["text"].to_pylist())
                ends = ids.offsets.to_numpy()[1:]
                ended = lists(np.insert(ids.values.to_numpy(), ends, end_id), ends + np.arange(1, len(ends) + 1))
                lengths = pc.list_value_length(ended).to_numpy().astype(np.int64)
                starts = before + np.cumsum(lengths) - lengths
                before += int(lengths.sum())
                columns = [batch["doc_id"], pa.array(np.full(len(batch), part, np.int32)), pa.array(starts), pa.array(lengths), ended]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in TOKENS.split(", ")])

    # The hash deals rows that share one id to several files; it doesn't change the order of ids.
    order = [F.col("doc_id"), F.xxhash64("text")]
    in_order = texts.documents(docs, id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(encode, TOKENS).write.options(**ORC_OPTIONS).orc(f"{folder}/tokens")
    sizes = spark.read.schema(TOKENS).orc(f"{folder}/tokens").groupBy("part").agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    sizes.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.options(**ORC_OPTIONS).orc(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids of all documents, or of those with the given ids.

    `start` counts the tokens of all documents before. Given ids are looked up by the files' statistics and Bloom
    filters, so most stripes aren't read.
    """
    rows = spark.read.schema(TOKENS).orc(f"{folder}/tokens")
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    parts = spark.read.schema(PARTS).orc(f"{folder}/parts").select("part", "start")
    return rows.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = [zlib.crc32(ids.astype("<u4")) for ids in batch["ids"].to_numpy(zero_copy_only=False)]
            columns = [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Writes the token ids of all documents of a table folder and reads them back."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fs.run_folder(spark, "token-files")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, folder)
    return with_checksums(read_tokens(spark, folder))
