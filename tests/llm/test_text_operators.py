"""Each text operator against a plain version of itself, on small invented rows with odd cases."""

import base64
import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from townsquare.llm import (
    bpe, exact_dedup, near_dedup, packing, quality_classifier, quality_rules, secrets, substring_dedup, suffix_array, texts, toxicity, warc,
)

SCHEMA = "doc_id long, text string, lang string, component string, kept string, base string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty and long texts, copies, near copies, shared passages, made-up secrets."""
    chance = random.Random(5)
    words = lambda n: [chance.choice("the of tree river stone walks under bright seven green old quiet".split()) + chance.choice("abcdefgh") for _ in range(n)]
    base = words(300)
    near = base[:150] + ["changed"] + base[151:]
    passage = " ".join(words(20))
    out = [None, "", " \n\t", "one", "Two words", "é😀 漢字 'll don't  two   spaces \n\n end ", "x" * 9000, "ab" * 300]
    out += [" ".join(base), " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(words(4000))]
    out += [" ".join(words(40)) + passage + " ".join(words(40)) for _ in range(5)]
    out += ["line one here\nline one here\nother\n" * 30, "token = 'abcdefghijklmnop' AKIAABCDEFGHIJKLMN deadbeefdeadbeef", "secret: password: hunter2hunter2x Zx81hJq02LmPq77sTgRe4VbNc3"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with further columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "c", "k", "b", 1) for i, t in rows], SCHEMA)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_exact_groups(docs, rows):
    found, last = by_id(exact_dedup.exact_groups(docs)), {t or "": i for i, t in rows}
    assert len(found) == len(rows)
    for i, t in rows:
        assert (found[i].keep_id, found[i].kept) == (last[t or ""], last[t or ""] == i)
        assert found[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


@pytest.mark.parametrize("width", [4, 5])
def test_near_groups_match_all_pairs(docs, rows, width):
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_dedup.groups(docs, shingle_words=width))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_pipeline_keeps_texts_that_differ_in_five_word_shingles(spark):
    """Two made-up texts share 82 % of their four-word shingles, but only 77 % of those of five words."""
    words = [f"w{n}" for n in range(82)]
    changed = ["other" if n in (20, 50) else word for n, word in enumerate(words)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert corpus_pipeline.drop_near_copies(spark, table, "").count() == 2
    assert near_dedup.groups(table, shingle_words=4).where("kept").count() == 1


def test_suffix_arrays_match_sorting():
    chance = random.Random(3)
    for trial in range(60):
        parts = [bytes(chance.choice(b"ab" if trial % 2 else b"abcd") for _ in range(chance.randint(1, 30))) * (1 + trial % 3) for _ in range(6)]
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        order = suffix_array.suffix_arrays(np.frombuffer(b"".join(parts), np.uint8), starts)
        for start, part in zip(starts, parts):
            assert (order[start : start + len(part)] - start).tolist() == sorted(range(len(part)), key=lambda i: part[i:])


def test_repeated_substrings(docs, rows):
    found, seen = by_id(substring_dedup.deduplicate(docs)), {}
    for i, t in rows:
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), sum(gone), spans), i
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_surroundings_are_told_apart_by_all_bits_of_their_hash():
    anchors = np.zeros(3, substring_dedup.ANCHOR)
    anchors["doc"], anchors["around"] = range(3), np.array([7, 7 + (1 << 32), 7], np.uint64)
    found, repeat = substring_dedup.split_repeats(anchors)
    assert found["doc"][repeat].tolist() == [2]


def test_repeats_return_in_few_rows_however_many_documents_they_are_of():
    """Made-up texts that share a passage: rows for shares of the documents say the same as a row for each document."""
    chance = random.Random(7)
    letters = lambda n: "".join(chance.choices("abcdefghijklmnop", k=n))
    passage = letters(200)
    data = pa.array([letters(60) + passage + letters(60) for _ in range(500)])
    keys = np.arange(500) * 7919 - 1_000_000
    found = [substring_dedup.anchors(c, np.arange(c.first, 500), keys[c.first :]) for c in texts.chunks(data)]
    frame = pd.DataFrame({"anchors": [substring_dedup.packed(f) for f in found], "repeats": b""})
    single, shared = substring_dedup.compare_anchors(frame), substring_dedup.compare_anchors(frame, 4)
    assert len(single) > 900 and len(shared) == 8
    for column, kind in (("ranges", substring_dedup.OWNED_RANGE), ("probes", substring_dedup.OWNED_PROBE)):
        values = substring_dedup.values_of(pa.chunked_array([pa.array(shared[column].dropna(), pa.binary())]), kind)
        expected = single[single[column].notna()]
        assert values == dict(zip(zip(expected["doc_id"], expected["text_key"]), expected[column]))


def test_surroundings_of_a_frequent_gram_are_sorted_in_parts():
    """Made-up texts share a passage, and some also what is around it; no group of strings gets large."""
    chance = random.Random(6)
    letters = lambda n: "".join(chance.choices("abcdefghijklmnop", k=n))
    passage, ends = letters(60), [letters(40) for _ in range(9000)]
    data = [chance.choice(ends) + passage + chance.choice(ends) for _ in range(30_000)]
    found = [substring_dedup.anchors(c, np.arange(c.first, len(data)), np.zeros(len(data), int)) for c in texts.chunks(pa.array(data))]
    marks = substring_dedup.compare_anchors(pd.DataFrame({"anchors": [substring_dedup.packed(f) for f in found], "repeats": b""}))
    open_ = marks[marks["probes"].notna()]
    rows = [substring_dedup.surroundings(i, 0, data[i], np.frombuffer(p, substring_dedup.PROBE)) for i, p in zip(open_["doc_id"], open_["probes"])]
    contexts = np.concatenate(rows)
    rest = contexts[~substring_dedup.same_contexts(contexts)]
    _, gram = np.unique(rest["gram"], return_inverse=True)
    assert np.bincount(gram, rest["before"] + 2.0 + rest["after"]).max() <= substring_dedup.SORT_BYTES

    ranges = {i: [r] for i, r in zip(marks["doc_id"], marks["ranges"]) if r is not None}
    for row in substring_dedup.compare_contexts(pd.DataFrame({"contexts": [contexts.tobytes()]})).itertuples():
        ranges.setdefault(row.doc_id, []).append(row.ranges)
    seen = {}
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if seen.setdefault(text[p : p + 50], i) < i:
                gone[p : p + 50] = True
        assert (substring_dedup.removed(len(text), ranges.get(i, [])) == gone).all()


def test_bpe_equals_the_library(docs, rows):
    path = vocabulary("byte_bpe_50k.json")
    library, found = Tokenizer.from_file(path), by_id(bpe.encode_documents(docs, path))
    digests = by_id(bpe.encoding_digests(docs, path))
    for i, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packing_holds_every_piece(docs, rows):
    path = vocabulary("word_bpe_49k.json")
    library, found = Tokenizer.from_file(path), packing.pack(docs, path).toPandas()
    library.no_truncation()
    lengths = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    assert found.groupby("doc_id")["length"].sum().to_dict() == lengths
    filled = found.sort_values("offset").groupby("sequence_id")["length"]
    assert filled.sum().max() <= 2048 and len(filled) == -(-sum(lengths.values()) // 2048)
    assert ((filled.cumsum() - found["length"]) == found["offset"]).all()


def test_secret_spans(docs, rows):
    found = by_id(secrets.report(docs))
    assert found[19].spans == "assign:0:25,access:27:45,hex:46:62"
    assert found[20].spans == "random:34:60" and found[20].n_assign == 0
    assert found[7].spans == "hex:0:600"
    assert all(found[i].spans == "" for i in range(19) if i != 7)
    clean = by_id(secrets.redact(docs))
    assert clean[19].text == "[secret]' [secret] [secret]" and clean[0].text is None and clean[5].text == dict(rows)[5]


def test_random_keys_among_identifiers(spark):
    """Made-up identifiers of words and a number; every hundredth row has a made-up random key instead."""
    chance = random.Random(6)
    words = "the user profile account value index order payment window config server request table column green river stone garden".split()
    styles = ["_".join, "-".join, "".join, lambda parts: parts[0] + "".join(part.title() for part in parts[1:])]
    identifier = lambda: chance.choice(styles)([*chance.choices(words, k=5), str(chance.randrange(1, 9999))])
    key = lambda: "".join(chance.choices(string.ascii_letters + string.digits, k=chance.randrange(22, 44)))
    table = spark.createDataFrame([(i, f"see {identifier() if i % 100 else key()} here") for i in range(3000)], "doc_id long, text string")
    reported = [i for i, row in by_id(secrets.report(table)).items() if row.spans]
    found = sum(i % 100 == 0 for i in reported)
    assert found >= 0.9 * 30 and found >= 0.9 * len(reported)


def test_quality_counts(docs, rows):
    found = by_id(quality_rules.judge(docs))
    for i, t in rows:
        words, lines = WORD.findall(t or ""), Counter(line for line in (t or "").split("\n") if WORD.search(line))
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {n + k for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert found[i].n_dup_lines == sum(lines.values()) - len(lines)
        assert found[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_rules_reject_texts_unlike_their_language(spark):
    """Made-up texts: English ones, long ones without common words, and French ones said to be English."""
    chance = random.Random(2)
    english, french = "the of and to in a is that for it".split(), "le les des et une du que qui dans pour".split()
    rare = lambda: "".join(chance.choice("abcdefghilmnoprstu") for _ in range(6))
    text = lambda n, common: " ".join(chance.choice(common) if common and chance.random() < 0.3 else rare() for _ in range(n))
    made = [text(300, english) for _ in range(40)] + [text(60, []), text(1500, []), text(300, french)]
    found = by_id(quality_rules.judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(made)], "doc_id long, text string, lang string")))
    assert sorted(i for i in found if not found[i].kept) == [40, 41, 42]
    assert not any(row.base_failed for row in found.values())


def test_quality_rules_of_a_rare_language(spark):
    """Made-up texts: one without any usual word or letter is the only one in its language."""
    chance = random.Random(3)
    letters = lambda symbols, n: "".join(chance.choices(symbols, k=n))
    text = lambda: " ".join(chance.choice("the of and to in".split()) if chance.random() < 0.3 else letters("abcdefghilmnoprstu", 6) for _ in range(200))
    odd = " ".join(letters("#$%&=+~", 5) for _ in range(200))
    made = [(i, text(), "en") for i in range(30)] + [(30, odd, "xx"), (31, text(), "yy"), (32, text(), None)]
    found = by_id(quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string, lang string")))
    assert [i for i, row in sorted(found.items()) if not row.kept] == [30]


def test_classifiers_on_held_out_rows(spark):
    """Invented texts: the toxic ones have an invented insult, the bad ones are full of symbols."""
    chance = random.Random(1)
    data = []
    for i in range(600):
        words = [chance.choice(["the", "of", "stone", "river", "green", "and", "walks"]) for _ in range(60)]
        toxic, bad = int(chance.random() < 0.3), int(chance.random() < 0.3)
        if toxic:
            words[chance.randrange(60)] = "snorgle."
        data.append((i, " ".join(w + "%$#" * bad for w in words), toxic, 1 - bad))
    table = spark.createDataFrame([*data, (900, None, None, None)], "doc_id long, text string, toxic int, quality int")
    labels = table.drop("text")
    for found, label in ((toxicity.score(table, labels), "toxic"), (quality_classifier.score(table, labels), "quality")):
        held = found.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
        assert held.where(F.col("predicted") == F.col(label)).count() > 0.95 * held.count()
        assert found.where("score BETWEEN 0 AND 1").count() == 601


def test_long_clean_texts_are_not_toxic(spark):
    """Made-up texts with an invented insult in some; the last is clean and has 200,000 sentences."""
    chance = random.Random(4)
    insult = lambda i: "You snorgle. " * (i % 3 == 0)
    data = [(i, "".join(chance.choice(["River walks. ", "Green stone. "]) for _ in range(20)) + insult(i), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame([*data, (300, "River walks. " * 200_000, None)], "doc_id long, text string, toxic int")
    found = by_id(toxicity.score(table, table.drop("text")))
    assert found[300].score == 0 and found[300].predicted == 0
    assert all(found[i].predicted == toxic for i, _, toxic in data)


def test_archive_conversion(spark):
    """A made-up archive with a version block, an address with a space, equal payloads and a cut-off end."""
    version = "1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    record = lambda url, body: f"{url} 192.0.2.1 19990102030405 text/html {len(body)}\n{body}\n"
    page = "HTTP/1.0 200 OK\r\n\r\nWARC/1.1\r\n\r\nsame"
    archive = record("filedesc://x", version) + record("http://a/b c", page) + record("http://d", page) + record("http://e", "") + "http://f 1 2 3 99\ncut"
    found = warc.convert(spark.createDataFrame([(7, bytearray(archive.encode())), (8, None)], "id long, content binary")).orderBy("part").collect()
    digest = base64.b32encode(hashlib.sha1(b"WARC/1.1\r\n\r\nsame").digest()).decode()
    assert [(r.part, r.record_type, r.target_uri) for r in found] == [(0, "revisit", "http://a/b c"), (1, "response", "http://d"), (2, "resource", "http://e")]
    assert found[0].payload_digest == digest and found[0].refers_to == 7 and found[0].date == "1999-01-02T03:04:05Z"


def test_damaged_archives(spark):
    """Made-up archives with a broken header line, a wrong length and no version block: all other records are read."""
    version = "1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    record = lambda url, body, length=None: f"{url} 192.0.2.1 19990102030405 text/html {length or len(body)}\n{body}\n"
    good, lines, wrong = record("http://a", "one\ntwo"), "http://b torn\nof two lines\n", record("http://c", "three and more", 5)
    first = record("filedesc://x", version) + good
    archives = [(1, first + lines + good + wrong + good), (2, good), (3, first + record("http://d", "cut", 99)), (4, ""), (5, first)]
    counted = version + "\n"  # a version block whose length includes the empty line after it
    archives.append((6, record("filedesc://x", counted)[:-1] + good + good))
    table = spark.createDataFrame([(i, bytearray(text.encode())) for i, text in archives], "id long, content binary")
    assert Counter(row.id for row in warc.parse(table).collect()) == {1: 3, 3: 1, 5: 1, 6: 2}
    start = len(first)
    expected = [(1, start, len(lines)), (1, start + len(lines + good), len(wrong)), (2, 0, len(good)), (3, start, len(archives[2][1]) - start)]
    assert sorted(tuple(row) for row in warc.damaged_ranges(table).collect()) == expected


def test_pipeline_on_rows_without_or_with_repeated_ids(spark, tmp_path):
    """Invented texts with an invented insult: every stage decides by row, whatever its id."""
    chance = random.Random(9)
    clean = lambda: " ".join(f"{chance.choice(['river', 'stone', 'green'])}{chance.randrange(999)}" for _ in range(40)) + "."
    toxic = lambda: clean() + " You snorgle."
    known = [(i, toxic() if i % 3 == 0 else clean()) for i in range(300)]
    copy, near = clean(), clean()
    odd = [(None, toxic()), (None, clean()), (1, toxic()), (3, clean()), (None, copy), (None, copy), (900, copy), (900, copy), (None, near), (None, near + " end")]
    schema = "doc_id long, text string"
    spark.createDataFrame([*known, *odd, (None, None)], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300) if i not in (1, 3)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = texts.stored(spark, stage(spark, docs, str(tmp_path)), f"test-{name}")
        if name != "packing":
            assert docs.columns == ["doc_id", "text"]
            kept[name] = Counter((row.doc_id, row.text) for row in docs.collect())
    harmless = Counter(row for row in [*known, *odd, (None, None)] if "snorgle" not in (row[1] or ""))
    assert kept["toxicity"] == harmless
    texts_left = Counter(text for _, text in kept["exact_dedup"].elements())
    assert set(texts_left) == {text for _, text in harmless} and set(texts_left.values()) == {1}
    assert kept["near_dedup"].total() == len(texts_left) - 1 and kept["secret_scan"].total() == kept["near_dedup"].total()
    assert docs.where("piece = 0").count() == kept["near_dedup"].total()


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    labels = none.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    word, byte = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.json")
    for result in (
        exact_dedup.exact_groups(none), near_dedup.groups(none), substring_dedup.deduplicate(none), bpe.encoding_digests(none, byte),
        packing.pack(none, word), secrets.report(none), quality_rules.judge(none), toxicity.score(none, labels), quality_classifier.score(none, labels),
    ):
        assert result.count() == 0


def test_substrings_of_documents_with_one_id(spark):
    """Invented texts: documents with one id keep what they share with each other and lose what an earlier id has."""
    chance = random.Random(8)
    words = lambda n: " ".join("".join(chance.choices("abcdefgh", k=6)) for _ in range(n))
    early, shared = words(20), words(20)
    rows = [(1, words(30) + early), (5, early + words(300)), (5, shared), (5, words(9) + shared + words(5) + early), (5, shared), (None, early)]
    found = substring_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == sorted((len(t), len(early) if i == 5 and early in t else 0) for i, t in rows)


def test_near_groups_keep_rows_without_an_id(spark):
    text = "one two three four five six seven"
    found = near_dedup.groups(spark.createDataFrame([(1, text), (2, text), (None, text), (None, "")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 0, True), (1, 1, True), (2, 1, False)]
