"""Toxicity: sentence scores learned from document labels only, combined by noisy-or.

A document is toxic if at least one of its sentences is. Each sentence has a probability from the
words in it; the document's is that of at least one sentence being toxic. Training on document
labels therefore also finds out which sentences offend. A sentence without words that speak for it
has the probability 0, so no document is toxic for its length alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from townsquare.llm import texts

#: Number of weights; words share one where their hashes agree.
WEIGHTS = 1 << 18
#: Labelled documents that the model is fitted on, at most. They are chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
#: A word gets a weight if it is in at least so many of them and if the share of toxic ones among
#: those is so many standard errors above the average. All other words keep the weight 0.
MIN_DOCUMENTS, MIN_LIFT = 5, 4.5
STEPS, RATE, DECAY = 300, 0.5, 2e-6
#: Log odds of a sentence before its words' weights are added. The one that predicts best in cross-validation is
#: taken. It isn't fitted with the weights: it would rise until harmless words that happen to have a weight make
#: long texts toxic.
BIASES = (-4.0, -6.0, -8.0)
#: Parts of the training documents in cross-validation, and gradient steps there.
FOLDS, TRIAL_STEPS = 3, 60
#: A sentence with a smaller probability counts as clean, as do all without a weighted word.
EVIDENCE = 0.01

#: Bytes that make up words: letters, digits and all of non-ASCII text.
WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Bytes that end a sentence.
STOP = np.isin(np.arange(256), list(b".!?\n"))


def sentences(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's weight and sentence, and each sentence's document; every document has one at least."""
    data = texts.lower_ascii(chunk.data)
    starts, ends = chunk.runs(WORD[data])
    stops = np.concatenate([[0], np.cumsum(STOP[data])])
    features = (chunk.hashes(starts, ends, data) % np.uint64(WEIGHTS)).astype(np.int64)
    # Numbered by the stops before it, and one more for each document, which may have no words.
    raw = np.concatenate([stops[starts], stops[chunk.ends]])
    _, number = np.unique(raw, return_inverse=True)
    owner = np.zeros(number.max() + 1, np.int64)
    owner[number] = np.concatenate([chunk.owner(starts), np.arange(len(chunk))])
    return features, number[: len(starts)], owner


def log_clean(weights: np.ndarray, bias: float, features: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    """Log of each sentence's probability of being clean."""
    return -np.logaddexp(0, bias + np.bincount(sentence, weights[features], minlength=n))


def fitted_weights(keys: np.ndarray, owner: np.ndarray, labels: np.ndarray, bias: float, steps: int) -> np.ndarray:
    """Word weights by gradient steps on the noisy-or likelihood of the labels.

    `keys` holds the distinct words of each sentence, and `owner` each sentence's document; documents without a label
    (NaN) take no part.
    """
    weights, n_docs = np.zeros(WEIGHTS), np.count_nonzero(~np.isnan(labels))
    sentence, features = np.divmod(keys, WEIGHTS)
    known = ~np.isnan(labels[owner[sentence]])
    sentence, features = sentence[known], features[known]
    pairs = np.unique(owner[sentence] * WEIGHTS + features)
    spread = np.bincount(pairs % WEIGHTS, minlength=WEIGHTS)
    toxic = np.bincount(pairs % WEIGHTS, labels[pairs // WEIGHTS], minlength=WEIGHTS)
    share = np.nanmean(labels) if n_docs else 0.0
    lifted = (spread >= MIN_DOCUMENTS) & (toxic - spread * share > MIN_LIFT * np.sqrt(spread * share * (1 - share)))
    sentence, features = sentence[lifted[features]], features[lifted[features]]
    # Sentences without such a word are clean for sure, so they don't matter.
    active, sentence = np.unique(sentence, return_inverse=True)
    owner = owner[active]
    squares = np.full(WEIGHTS, 1e-8)
    for _ in range(steps):
        clean = log_clean(weights, bias, features, sentence, len(active))
        total = np.bincount(owner, clean, minlength=len(labels))
        # Slope of the loss by a document's log probability of being clean.
        toxic = -np.expm1(np.minimum(total, -1e-9))
        slope = np.where(labels == 1, -np.exp(total) / toxic, 1.0) / n_docs
        signal = slope[owner] * -np.expm1(clean)
        gradient = np.bincount(features, signal[sentence], minlength=WEIGHTS) + DECAY * weights
        squares += gradient * gradient
        weights -= RATE * gradient / np.sqrt(squares)
    return weights


def document_scores(weights: np.ndarray, bias: float, keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's probability of being toxic, and the log of each sentence's probability of being clean."""
    clean = log_clean(weights, bias, keys % WEIGHTS, keys // WEIGHTS, len(owner))
    clean[clean > np.log1p(-EVIDENCE)] = 0
    return 1 - np.exp(np.bincount(owner, clean, minlength=n)), clean


def best_bias(keys: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> float:
    """The bias with the fewest wrong predictions for documents that the weights weren't fitted on; the middle one if equal."""
    fold = np.arange(len(labels)) % FOLDS
    wrong = {}
    for bias in BIASES:
        wrong[bias] = 0
        for part in range(FOLDS):
            weights = fitted_weights(keys, owner, np.where(fold == part, np.nan, labels), bias, TRIAL_STEPS)
            scores, _ = document_scores(weights, bias, keys, owner, len(labels))
            wrong[bias] += np.count_nonzero(((scores >= 0.5) != labels)[fold == part])
    return min(BIASES, key=lambda bias: (wrong[bias], abs(bias - np.median(BIASES))))


def train(batches: list[pa.RecordBatch]) -> np.ndarray:
    """Word weights fitted on labelled documents, and the bias behind them. The order of the documents makes no difference."""
    rows = sorted(((text, label) for batch in batches for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist())))
    if not rows:
        return np.append(np.zeros(WEIGHTS), np.median(BIASES))
    keys, owner, n_docs, n_sentences = [], [], 0, 0
    for chunk in texts.chunks(pa.array([text for text, _ in rows])):
        features, sentence, owners = sentences(chunk)
        keys.append(np.unique((sentence + n_sentences) * WEIGHTS + features))  # a word counts once in a sentence
        owner.append(owners + n_docs)
        n_docs, n_sentences = n_docs + len(chunk), n_sentences + len(owners)
    keys, owner, labels = np.concatenate(keys), np.concatenate(owner), np.array([label for _, label in rows], float)
    bias = best_bias(keys, owner, labels)
    return np.append(fitted_weights(keys, owner, labels, bias, STEPS), bias)


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> np.ndarray:
    """Trains in one task on a bounded sample of labelled documents that aren't held out."""
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & ~texts.held_out(F.col("doc_id")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = texts.documents(docs, id_col, text_col).join(F.broadcast(sample), "doc_id").select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([train(list(batches)).astype(np.float32).tobytes()])], ["model"])

    fitted = rows.repartition(1).mapInArrow(run, "model binary").first()
    if fitted is None:  # no rows, so no task ran
        return train([])
    return np.frombuffer(fitted.model, np.float32).astype(float)


def score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted, worst_start, worst_end, worst_score.

    worst_* give the byte range (UTF-8) and the probability of the most offending sentence. A null
    or empty text is one empty sentence. Null labels are left out; without any, all scores are 0.
    """
    scored = apply_model(docs, fit(docs, labels, id_col, text_col, label_col), id_col, text_col)
    held = F.coalesce(texts.held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held, *scored.columns[1:])


def apply_model(docs: DataFrame, fitted: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What `score` returns except held_out, by a model that `fit` made. Any long column can serve as the id."""
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value[:-1], model.value[-1]
        for batch in batches:
            for chunk in texts.chunks(batch["text"]):
                features, sentence, owner = sentences(chunk)
                keys = np.unique(sentence * WEIGHTS + features)
                scores, clean = document_scores(weights, bias, keys, owner, len(chunk))
                order = np.lexsort((clean, owner))
                worst = order[np.searchsorted(owner[order], np.arange(len(chunk)))]
                # The sentence's range: between the stops around it.
                stops = np.concatenate([[-1], np.flatnonzero(STOP[chunk.data])])
                number = np.unique(np.concatenate([np.cumsum(np.append(0, STOP[chunk.data]))[chunk.runs(WORD[chunk.data])[0]], np.cumsum(np.append(0, STOP[chunk.data]))[chunk.ends]]))[worst]
                start = np.maximum(stops[number] + 1, chunk.starts) - chunk.starts
                end = np.minimum(stops[np.minimum(number + 1, len(stops) - 1)] + 1, chunk.ends) - chunk.starts
                columns = [batch["doc_id"].slice(chunk.first, len(chunk)), *map(pa.array, (scores, start, end, 1 - np.exp(clean[worst])))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "worst_start", "worst_end", "worst_score"])

    scored = texts.documents(docs, id_col, text_col).mapInArrow(apply, "doc_id long, score double, worst_start long, worst_end long, worst_score double")
    return scored.select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_start", "worst_end", "worst_score"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores all documents of a table folder by its toxicity labels."""
    return score(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
