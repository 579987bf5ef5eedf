"""Substring deduplication: long strings that an earlier document holds too are removed, byte by byte.

Equal strings are found by suffix arrays, but only where there can be any: each text has anchors, the
least of the grams in every window, and equal windows have equal anchors. So suffixes are only sorted
together with those around the same gram, and equal surroundings only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from townsquare.llm import texts
from townsquare.llm.suffix_array import firsts, suffix_arrays
from townsquare.sources.files import session_conf

#: Length of the strings that may not repeat, and of the grams that serve as anchors.
STRING_BYTES, GRAM_BYTES = 50, 20
#: What strings with the anchor can reach on either side of it, and half of that.
REACH, HALF = STRING_BYTES - GRAM_BYTES, (STRING_BYTES - GRAM_BYTES) // 2
#: Text whose anchors are compared in one task; bytes whose suffixes are sorted at once, or as many long texts.
BUCKET_BYTES, SORT_BYTES, SORT_TEXTS = 16 << 20, 800_000, 16
#: Anchors that a task gathers before it deals them to buckets, so that their parts stay large where buckets are many.
DEALT_ANCHORS = 400_000

#: An anchor stands for the strings whose least gram it is; together they reach `before` and `after` bytes
#: beyond it. around: hash of all they reach; left, right: of the half nearest to the gram; text: hash of the
#: document's text and id, which tells apart documents with one id.
ANCHOR = np.dtype(
    [("gram", "<u8"), ("around", "<u8"), ("left", "<u2"), ("right", "<u2"), ("doc", "<i8"), ("text", "<i4"), ("at", "<i4"), ("before", "u1"), ("after", "u1")]
)
#: parts: how many groups the strings around its gram are dealt to; 1 leaves the surroundings whole.
#: The gram itself is in the text that the probe is for.
PROBE = np.dtype([("at", "<i4"), ("before", "u1"), ("after", "u1"), ("parts", "<u4")])
#: A byte range of a text, and ranges and probes with the document that they are of.
RANGE = np.dtype([("start", "<i4"), ("end", "<i4")])
OWNED_RANGE, OWNED_PROBE = (np.dtype([("doc", "<i8"), ("text", "<i4"), ("value", kind)]) for kind in (RANGE, PROBE))
#: Surroundings of an anchor without its gram: REACH bytes on each side, 0 beyond `before` and `after`.
CONTEXT = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("text", "<i4"), ("at", "<i4"), ("before", "u1"), ("after", "u1"), ("bytes", "u1", 2 * REACH)])
#: Stands for the gram when suffixes are sorted; no UTF-8 text has this byte.
GRAM_MARK = 0xFF


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each `width` neighbours, where their least value is; the first of equal ones."""
    places = np.arange(len(values), dtype=np.int32)
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        later = values[step:] < values[:-step]
        places = np.where(later, places[step:], places[:-step])
        values = np.minimum(values[step:], values[:-step])
        reached += step
    return places


def anchors(chunk: texts.Chunk, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """ANCHOR rows of a chunk's documents. Every string of STRING_BYTES inside a document belongs to one."""
    size = len(chunk.data)
    if size < STRING_BYTES:
        return np.empty(0, ANCHOR)
    starts = np.arange(size - GRAM_BYTES + 1)
    grams = chunk.hashes(starts, starts + GRAM_BYTES)
    places = least_places(grams, REACH + 1)
    long = chunk.ends - chunk.starts >= STRING_BYTES
    change = np.zeros(len(places) + 1, np.int8)
    change[chunk.starts[long]] = 1
    change[(chunk.ends - STRING_BYTES + 1)[long]] -= 1
    # Strings that cross documents belong to no anchor; the others' anchors ascend with them.
    places = np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, places, -1)
    cuts = np.flatnonzero(firsts(places))
    lasts = np.append(cuts[1:], len(places)) - 1
    inside = places[cuts] >= 0
    low, high = cuts[inside], lasts[inside] + STRING_BYTES
    at = places[low].astype(np.int64)
    owner = chunk.owner(at)
    found = np.empty(len(at), ANCHOR)
    found["gram"], found["doc"], found["text"], found["at"] = grams[at], ids[owner], keys[owner], at - chunk.starts[owner]
    found["before"], found["after"] = at - low, high - at - GRAM_BYTES
    bounds = [(low, high), (np.maximum(at - HALF, low), at), (at + GRAM_BYTES, np.minimum(at + GRAM_BYTES + HALF, high))]
    found["around"], found["left"], found["right"] = (chunk.hashes(*b) for b in bounds)
    return found


def packed(rows: np.ndarray) -> bytes:
    """Rows column by column, which compresses better."""
    return b"".join(rows[name].tobytes() for name in rows.dtype.names)


def unpacked(blobs: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    """The rows of several `packed` results."""
    parts = []
    for blob in blobs:
        rows, at = np.empty(len(blob) // kind.itemsize, kind), 0
        for name in kind.names:
            rows[name] = np.frombuffer(blob, kind[name], len(rows), at)
            at += kind[name].itemsize * len(rows)
        parts.append(rows)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def split_repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors, and which of them have the same surroundings in a document with a smaller id."""
    repeat = np.zeros(len(found), bool)
    if len(found):
        # `around` differs wherever the reach does, but for a chance that the other columns rule out.
        order = np.argsort(found["around"])
        heads = np.flatnonzero(firsts(*(found[name][order] for name in ("around", "gram", "before", "after"))))
        docs = found["doc"][order]
        repeat[order] = docs > np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(docs))))
    return found, repeat


def covered(anchor: np.ndarray) -> np.ndarray:
    """The RANGE that each anchor's strings fill."""
    found = np.empty(len(anchor), RANGE)
    found["start"], found["end"] = anchor["at"] - anchor["before"], anchor["at"] + GRAM_BYTES + anchor["after"]
    return found


def by_document(rows: np.ndarray, *values: np.ndarray) -> tuple[dict[str, np.ndarray], list[list[bytes]]]:
    """The documents that `rows` are of and, for each column of values, the bytes of each document's rows."""
    order = np.lexsort((rows["text"], rows["doc"]))
    docs, keys = rows["doc"][order], rows["text"][order]
    cuts = np.flatnonzero(firsts(docs, keys)) if len(rows) else np.empty(0, np.int64)
    found = [[part.tobytes() for part in np.split(v[order], cuts[1:])] if len(cuts) else [] for v in values]
    return {"doc_id": docs[cuts], "text_key": keys[cuts]}, found


def dealt(rows: np.ndarray, number: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each number, in the order they have."""
    order = np.argsort(number, kind="stable")
    rows, number = rows[order], number[order]
    cuts = np.flatnonzero(firsts(number)).tolist() if len(rows) else []
    for start, stop in zip(cuts, [*cuts[1:], len(rows)]):
        yield int(number[start]), rows[start:stop]


def handed_back(rows: np.ndarray, values: np.ndarray, column: str, shares: int | None) -> pd.DataFrame:
    """Values for the documents that `rows` are of, a row for each document or for each of so many shares of all documents.

    The more buckets there are, the fewer values of one document each has; rows for shares stay large all the same.
    """
    if shares is None:
        docs, (found,) = by_document(rows, values)
        return pd.DataFrame(docs | {column: found})
    owned = np.empty(len(rows), [("doc", "<i8"), ("text", "<i4"), ("value", values.dtype)])
    owned["doc"], owned["text"], owned["value"] = rows["doc"], rows["text"], values
    parts = [(share, packed(part)) for share, part in dealt(owned, owned["text"] % np.int64(shares))]
    return pd.DataFrame(parts, columns=["share", column])


def in_several(rows: np.ndarray, side: str) -> np.ndarray:
    """Which anchors have the same gram and the same half next to it in more than one document."""
    both = texts.mix(rows["gram"] + rows[side] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both)
    heads = np.flatnonzero(firsts(both[order]))
    shared = np.zeros(len(rows), bool)
    if len(heads):
        docs = rows["doc"][order]
        several = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
        shared[order] = np.repeat(several, np.diff(np.append(heads, len(order))))
    return shared


def parts_of_grams(rows: np.ndarray) -> np.ndarray:
    """For each anchor, how many groups its gram's strings need so that each group's text is about SORT_BYTES."""
    _, gram = np.unique(rows["gram"], return_inverse=True)
    reach = rows["before"].astype(np.int64) + rows["after"]
    text, strings = np.bincount(gram, reach + 2), np.bincount(gram, reach - REACH + 1)
    return np.where(text > SORT_BYTES, 2 + strings * (REACH + 2) // SORT_BYTES, 1)[gram]


def compare_anchors(frame: pd.DataFrame, shares: int | None = None) -> pd.DataFrame:
    """Of one bucket's anchors: ranges that are repeats for sure, and probes for those whose surroundings must be compared."""
    found, repeat = split_repeats(unpacked(frame["anchors"], ANCHOR))
    sure = np.concatenate([unpacked(frame["repeats"], ANCHOR), found[repeat]])
    rest = found[~repeat]
    # A string fills the half before its gram or more than the half after it, so a partner shares one of them.
    left, right = rest["before"] >= HALF, rest["after"] > HALF
    left[left], right[right] = in_several(rest[left], "left"), in_several(rest[right], "right")
    # Where only one half is shared, only the strings that fill it can repeat.
    rest["after"] = np.where(right, rest["after"], np.minimum(rest["after"], REACH - HALF))
    rest["before"] = np.where(left, rest["before"], np.minimum(rest["before"], HALF - 1))
    rest = rest[left | right]
    probes = np.empty(len(rest), PROBE)
    for name in ("at", "before", "after"):
        probes[name] = rest[name]
    probes["parts"] = parts_of_grams(rest)
    certain, others = handed_back(sure, covered(sure), "ranges", shares), handed_back(rest, probes, "probes", shares)
    return pd.concat([certain.assign(probes=None), others.assign(ranges=None)])


def context_hashes(contexts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each context's bytes."""
    weights = texts.mix(np.arange(1, 2 * REACH + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.empty(len(contexts), np.uint64)
    for at in range(0, len(contexts), 1 << 16):  # the products take eight times the bytes
        sums[at : at + (1 << 16)] = (contexts["bytes"][at : at + (1 << 16)] * weights).sum(axis=1, dtype=np.uint64)
    return texts.mix(sums)


def spread(contexts: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Contexts where those of frequent grams are cut into their single strings, dealt to groups by a hash.

    Equal strings have the same gram at the same place, so they meet in one group. Each group has its
    own value in place of the gram, and is compared and sorted apart from the others.
    """
    often = parts > 1
    if not often.any():
        return contexts
    whole, parts = contexts[often], parts[often].astype(np.uint64)
    count = whole["before"].astype(np.int64) + whole["after"] - REACH + 1
    single = np.repeat(whole, count)
    single["before"] -= (np.arange(len(single)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint8)
    single["after"] = REACH - single["before"]
    # Every string has REACH bytes around its gram: the last `before` of the first half, and on from there.
    place, before = np.arange(2 * REACH), single["before"][:, None].astype(np.int64)
    single["bytes"] *= (place >= REACH - before) & (place < 2 * REACH - before)
    part = context_hashes(single) % np.repeat(parts, count)
    single["gram"] = texts.mix(single["gram"] + (part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate([contexts[~often], single])


def surroundings(number: int, key: int, text: str, probes: np.ndarray) -> np.ndarray:
    """CONTEXT rows of a document's probes."""
    data = np.frombuffer(text.encode(), np.uint8)
    padded = np.pad(data, REACH)
    context = np.empty(len(probes), CONTEXT)
    context["doc"], context["text"] = number, key
    whole = texts.Chunk(0, data, np.zeros(1, np.int64), np.array([len(data)]))
    context["gram"] = whole.hashes(probes["at"], probes["at"] + GRAM_BYTES)
    for name in ("at", "before", "after"):
        context[name] = probes[name]
    around = np.lib.stride_tricks.sliding_window_view(padded, STRING_BYTES + REACH)[probes["at"]]
    sides = np.concatenate([around[:, :REACH], around[:, -REACH:]], axis=1)
    place = np.arange(2 * REACH)
    context["bytes"] = np.where((place >= REACH - probes["before"][:, None]) & (place < REACH + probes["after"][:, None]), sides, 0)
    return spread(context, probes["parts"])


def same_contexts(contexts: np.ndarray) -> np.ndarray:
    """Which contexts are wholly equal to one of a document with a smaller id."""
    key = context_hashes(contexts)
    order = np.lexsort((contexts["doc"], contexts["after"], contexts["before"], key, contexts["gram"]))
    new = firsts(*(column[order] for column in (contexts["gram"], key, contexts["before"], contexts["after"])))
    data = contexts["bytes"][order]
    new[1:] |= (data[1:] != data[:-1]).any(axis=1)  # the hash only brings equal ones together
    docs = contexts["doc"][order]
    same = np.zeros(len(contexts), bool)
    if len(order):
        same[order] = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    return same


def repeated_strings(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(context with the string, its start) of every string in the surroundings of equal grams that a smaller document has too.

    Suffix arrays bring equal strings together: the suffixes that start a whole string are compared
    with their neighbours, and a run of equal ones is a repeat for all but its smallest id.
    """
    if not len(contexts):
        return contexts[["doc", "text"]], np.empty(0, np.int64)
    # By size of the gram's group: sorting takes as many steps as the largest text of a batch has groups.
    _, gram, users = np.unique(contexts["gram"], return_inverse=True, return_counts=True)
    contexts = contexts[np.lexsort((gram, users[gram]))]
    before, after = (contexts[name].astype(np.int64) for name in ("before", "after"))
    # Each context is what is before the gram, a mark for the gram, what is after it, and an end.
    data = np.zeros((len(contexts), 2 * REACH + 2), np.uint8)
    data[:, :REACH], data[:, REACH], data[:, REACH + 1 : -1] = contexts["bytes"][:, :REACH], GRAM_MARK, contexts["bytes"][:, REACH:]
    column = np.arange(data.shape[1])
    data = data[((column >= REACH - before[:, None]) & (column <= REACH + after[:, None])) | (column == data.shape[1] - 1)]
    begins = np.concatenate([[0], np.cumsum(before + after + 2)])
    heads = begins[np.append(np.flatnonzero(firsts(contexts["gram"])), len(contexts))]
    strings = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(REACH, np.uint8)), REACH + 1)
    found = []
    at = 0
    while at < len(heads) - 1:
        # Whole texts, one for each gram: SORT_BYTES of them, or SORT_TEXTS if they are long.
        size = max(SORT_BYTES, SORT_TEXTS * (heads[at + 1] - heads[at]))
        stop = min(max(at + 1, np.searchsorted(heads, heads[at] + size)), len(heads) - 1)
        order = suffix_arrays(data[heads[at] : heads[stop]], heads[at:stop] - heads[at]) + heads[at]
        first, last = np.searchsorted(begins, (heads[at], heads[stop]))
        row = np.repeat(np.arange(first, last), np.diff(begins[first : last + 1]))[order - heads[at]]
        offset = order - begins[row]
        whole = offset <= before[row] + after[row] - REACH
        order, row, offset = order[whole], row[whole], offset[whole]
        gram, string = contexts["gram"][row], strings[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (string[1:] != string[:-1]).any(axis=1))
        docs = contexts["doc"][row]
        least = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
        repeat = docs > least
        found.append((contexts[["doc", "text"]][row[repeat]], (contexts["at"][row] - before[row] + offset)[repeat]))
        at = stop
    return tuple(np.concatenate([f[n] for f in found]) for n in range(2))


def compare_contexts(frame: pd.DataFrame, shares: int | None = None) -> pd.DataFrame:
    """Of one bucket's contexts: the ranges of strings that a document with a smaller id has too."""
    contexts = np.frombuffer(b"".join(frame["contexts"]), CONTEXT)
    same = same_contexts(contexts)
    rows, starts = repeated_strings(contexts[~same])
    strings = np.empty(len(starts), RANGE)
    strings["start"], strings["end"] = starts, starts + STRING_BYTES
    return handed_back(np.concatenate([contexts[["doc", "text"]][same], rows]), np.concatenate([covered(contexts[same]), strings]), "ranges", shares)


def bucket_of(rows: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each row's gram."""
    return (rows["gram"] >> np.uint64(20)) % np.uint64(buckets)


def settled(rows: DataFrame, label: str) -> DataFrame:
    """Rows written to the shared folder. What was shuffled for them is deleted, so it takes no room while later steps run."""
    with session_conf(rows.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        return texts.stored(rows.sparkSession, rows, label)


def values_of(blobs: pa.ChunkedArray, kind: np.dtype) -> dict[tuple[int, int], bytes]:
    """What was handed back for each document (doc_id, text_key) of one share."""
    owned = unpacked(blobs.to_pylist(), kind)
    docs, (found,) = by_document(owned, owned["value"])
    return dict(zip(zip(docs["doc_id"].tolist(), docs["text_key"].tolist()), found))


def repeated_ranges(docs: DataFrame, shares: int) -> DataFrame:
    """(share, ranges) for documents given as (share, doc_id, text_key, text): byte ranges that repeat an earlier document's strings."""
    docs = docs.where("doc_id IS NOT NULL")
    buckets = shares

    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        found, repeat = split_repeats(np.concatenate(held))
        new, repeats = (dict(dealt(rows, bucket_of(rows, buckets))) for rows in (found[~repeat], found[repeat]))
        columns = [pa.array(list(new), pa.int64())]
        columns += [pa.array([packed(part.get(b, found[:0])) for b in new], pa.binary()) for part in (new, repeats)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "anchors", "repeats"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for chunk in texts.chunks(batch["text"]):
                held.append(anchors(chunk, ids[chunk.first :], keys[chunk.first :]))
                count += len(held[-1])
                if count >= DEALT_ANCHORS:
                    yield deal(held)
                    held, count = [], 0
        if held:
            yield deal(held)

    marks = docs.mapInArrow(find, "bucket long, anchors binary, repeats binary").groupBy("bucket")
    marks = settled(marks.applyInPandas(lambda frame: compare_anchors(frame, shares), "share long, ranges binary, probes binary"), "anchors")

    def cut(share: pa.Table, marks: pa.Table) -> pa.Table:
        probes, rows = values_of(marks["probes"], OWNED_PROBE), [np.empty(0, CONTEXT)]
        for number, key, text in zip(*(share[name].to_pylist() for name in ("doc_id", "text_key", "text")), strict=True):
            if (number, key) in probes:
                rows.append(surroundings(number, key, text, np.frombuffer(probes[number, key], PROBE)))
        rows = np.concatenate(rows)
        parts = list(dealt(rows, bucket_of(rows, buckets)))
        return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int64()), "contexts": pa.array([p.tobytes() for _, p in parts], pa.binary())})

    probes = marks.where("probes IS NOT NULL").select("share", "probes").groupBy("share")
    contexts = docs.groupBy("share").cogroup(probes).applyInArrow(cut, "bucket long, contexts binary").groupBy("bucket")
    found = settled(contexts.applyInPandas(lambda frame: compare_contexts(frame, shares), "share long, ranges binary"), "repeats")
    return marks.where("ranges IS NOT NULL").drop("probes").unionByName(found)


def removed(size: int, ranges_: list[bytes]) -> np.ndarray:
    """True for each byte of a text that lies in a range."""
    bounds = np.clip(np.frombuffer(b"".join(ranges_), "<i4").reshape(-1, 2), 0, size)
    change = np.bincount(bounds[:, 0], minlength=size + 1) - np.bincount(bounds[:, 1], minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text.

    Each byte is removed that lies in a string of STRING_BYTES which starts in a document with a
    smaller id too. kept_text is what is left, with replacement characters where a cut went through
    a character; the digest is of the exact bytes. A null or empty text stays empty, and rows
    without an id stay whole. Rows with one id are documents of their own, but none is earlier than another.
    """
    rows = texts.documents(docs, id_col, text_col)
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shares = 1 + total // BUCKET_BYTES
    # The key depends on the id too, so that copies of one text are dealt to all shares.
    rows = rows.withColumn("text_key", F.hash("text", "doc_id")).withColumn("share", F.pmod(F.col("text_key").cast("long"), F.lit(shares)))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"

    def remove(share: pa.Table, found: pa.Table) -> pa.Table:
        ranges, out = values_of(found["ranges"], OWNED_RANGE), []
        for number, key, text in zip(*(share[name].to_pylist() for name in ("doc_id", "text_key", "text")), strict=True):
            data = text.encode()
            gone = removed(len(data), [ranges.get((number, key), b"")])
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        values = zip(*out, strict=True) if out else [[]] * 5
        return pa.table([share["doc_id"], *(pa.array(list(v), k) for v, k in zip(values, kinds, strict=True))], [c.split()[0] for c in columns.split(", ")])

    return rows.groupBy("share").cogroup(repeated_ranges(rows, shares).groupBy("share")).applyInArrow(remove, columns)


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Reports what is removed from all documents of a table folder."""
    return deduplicate(spark.read.parquet(f"{tables}/documents.parquet")).drop("kept_text")
