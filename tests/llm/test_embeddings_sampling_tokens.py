"""Whitening, importance resampling and token files against plain versions, on small invented rows with odd cases."""

import hashlib
import math
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from townsquare.llm import contour, resampling, token_files, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def spectrum(values, seed=1):
    """A symmetric matrix with these eigenvalues."""
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return axes * np.array(values, float) @ axes.T


@pytest.mark.parametrize(
    "values, wanted",
    [
        (range(40, 0, -1), 4),
        (range(40, 0, -1), 40),  # several intervals
        ([5] * 20 + [1] * 10, 3),  # one value many times, more often than an interval holds
        ([9, 9, 9, 3, 3, 1e-3], 5),
        ([1 + 1e-6 * n for n in range(30)], 6),  # close together
        ([7], 4),
        ([2, 1, 0, 0], 4),  # zero variance
        ([0, 0, 0], 2),
    ],
)
def test_contour_integration_finds_the_leading_eigenpairs(values, wanted):
    matrix = spectrum(values)
    found, vectors = contour.leading(matrix, wanted)
    expected = [v for v in sorted(values, reverse=True) if v > 0][:wanted]
    assert np.allclose(found, expected, rtol=1e-12) and vectors.shape == (len(values), len(expected))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(map(float, values), default=1) + 1e-30)
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-8)


def vectors_frame(spark, rows):
    return spark.createDataFrame(
        [(i, v, 1, 2, "x") for i, v in rows], "vec_id long, embedding array<float>, n int, component int, x string"
    )


def test_whitening_matches_a_dense_solution(spark):
    chance = np.random.default_rng(3)
    good = [(i, [float(np.float32(v)) for v in chance.standard_normal(6) * [5, 3, 2, 1, 1, 1]]) for i in range(200)]
    good += [(500 + i, good[0][1]) for i in range(100)] + [good[1]]  # a third of all rows equal, one id twice
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5), (904, [1.0]), (905, [])]
    found = whitening.whiten(vectors_frame(spark, good + odd)).orderBy("vec_id", "component").collect()

    x = np.array([[math.floor(256 * v) for v in vector] for _, vector in sorted(good)])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = [(i, c + 1, n, int(d), abs(w[c])) for (i, _), d, w in zip(sorted(good), ((n * x - sums) ** 2).sum(1), expected) for c in range(4)]
    got = sorted((r.vec_id, r.component, r.n, int(r.deviation), abs(r.whitened)) for r in found)
    assert [r[:4] for r in got] == [r[:4] for r in sorted(rows)]
    assert np.allclose([r[4] for r in got], [r[4] for r in sorted(rows)], atol=1e-10)
    assert np.allclose([r.explained for r in found[:4]], values[::-1][:4] / values.sum())
    assert max(r.identity_error for r in found) < 1e-10


def test_whitening_without_variance_and_with_huge_entries(spark):
    assert whitening.whiten(vectors_frame(spark, [])).count() == 0
    assert whitening.whiten(vectors_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitening.whiten(vectors_frame(spark, [(1, [0.0, 0.0]), (2, [2e8, 2e8])])).collect()
    x = math.floor(256 * float(np.float32(2e8)))
    assert {(r.vec_id, r.component, int(r.deviation)) for r in line} == {(1, 1, 2 * x * x), (2, 1, 2 * x * x)}


def documents(spark, rows):
    return spark.createDataFrame(
        [(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, score int, rank int, part int"
    )


TEXTS = [None, "", " ", "One two", "ÄÖ straße 漢字 a-b_c 42", "w" * 5000 + " tail " + "v" * 60, "river stone " * 30]
TEXTS += [" ".join(f"word{(i * j) % 17} Common{j % 5}" for j in range(12 + i % 7)) for i in range(60)]


def parts(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_matches_sorting_everything(spark):
    rows = list(enumerate(TEXTS))
    target = ["river stone river", None, "word3 common1 word6"]
    found = {r.doc_id: r for r in resampling.resample(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    own, wanted = (np.bincount([b for t in texts for b in parts(t)[1]], minlength=10_000).tolist() for texts in (TEXTS, target))
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(own, wanted)]
    scores = {}
    for i, text in rows:
        n_words, hashed = parts(text)
        weight = sum(gain[b] for b in hashed) // len(hashed) if hashed else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (found[i].n_words, found[i].n_features, found[i].weight, found[i].score) == (n_words, len(hashed), weight, scores[i])
    order = sorted((i for i, t in rows if parts(t)[0] >= 20), key=lambda i: (-scores[i], i))
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: n + 1 for n, i in enumerate(order[: len(order) // 4])}


def test_resampling_of_repeated_and_missing_ids_and_of_nothing(spark):
    text = "one two three four five " * 5
    target = spark.createDataFrame([], "text string")
    found = resampling.resample(documents(spark, [(5, text)] * 30 + [(None, text)] * 10), target).collect()
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 11))
    assert resampling.resample(documents(spark, []), target).count() == 0


def test_thresholds_are_exact_among_ties(spark):
    rows = spark.createDataFrame([(v,) for v in [7] * 50 + [-3] * 5 + [10**12, -(10**12)]], "v long")
    assert [resampling.threshold(rows, F.col("v"), n) for n in (1, 2, 51, 52, 57)] == [10**12, 7, 7, -3, -(10**12)]


SPACED = [None, "", " ", "a", "  two  spaces\n \n and   more ", " lead", "trail ", "it's 'll don't", "<|endoftext|> x", "a  <|endoftext|>  b"]
SPACED += ["tab\tand\x0bothers\x1cend", "no\xa0break \xa0 é漢😀", "line\n next\n\n  last\n", "x" * 3000, "many words here " * 2000, "same", "same"]


def test_token_files_match_the_library(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    rows = [(100 - i, text) for i, text in enumerate(SPACED)]
    token_files.write_tokens(documents(spark, rows), path, scratch)
    found, start = sorted(token_files.read_tokens(spark, scratch).collect(), key=lambda r: r.start), 0
    for (i, text), row in zip(sorted(rows), found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, start, len(ids), ids), text
        start += len(ids)
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksums(token_files.read_tokens(spark, scratch)).collect()}
    assert sums == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4")) for r in found}

    some = token_files.read_tokens(spark, scratch, [97, 90, 5])
    assert {r.doc_id: r.start for r in some.collect()} == {r.doc_id: r.start for r in found if r.doc_id in (97, 90)}
    assert "PushedFilters: [In(doc_id" in some._jdf.queryExecution().toString()


def test_pieces_of_texts_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, chance = Tokenizer.from_file(path), random.Random(4)
    library.no_truncation(), library.no_padding()
    # Made up for the test: texts of random characters, most of them at the borders of the split's classes.
    odd = [*" \n\t'.,;-_²½ªµ×÷éßĠŁɏɐЖ҂ΆΩ϶אلًـ한҃ё漢ا😀", "\u0301", "\xa0", "\x00", "\x01", "\x1c", "\ue000", "'s", "'ll", "<|endoftext|>", "12", "river", "Über", "The"]
    batch = ["".join(chance.choices(odd + [" "] * 12 + ["a", "stone"] * 4, k=chance.randrange(25))) for _ in range(6000)]
    found = token_files.PieceTokenizer(Path(path).read_bytes()).encode(batch).to_pylist()
    expected = [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]
    assert [text for text, a, b in zip(batch, found, expected, strict=True) if a != b] == []


def test_words_are_tokenized_once_whatever_follows_them(monkeypatch):
    tokenizer = token_files.PieceTokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes())
    given, encode = [], tokenizer.encode_pieces
    monkeypatch.setattr(tokenizer, "encode_pieces", lambda pieces: given.extend(pieces.to_pylist()) or encode(pieces))
    tokenizer.encode(["A river, a river. A river; a river", "a river! a river, a river"])
    assert sorted(given) == sorted(["A", "a", " A", " a", " river", ",", ".", ";", "!"])


def test_token_files_of_repeated_and_missing_ids_and_of_nothing(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(documents(spark, [(1, "b"), (None, "x"), (1, "a"), (1, "a"), (0, "c")]), path, f"{scratch}/some")
    found = sorted(token_files.read_tokens(spark, f"{scratch}/some").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start) for r in found] == [(None, 0), (0, 2), (1, 4), (1, 6), (1, 8)]
    token_files.write_tokens(documents(spark, []), path, f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
