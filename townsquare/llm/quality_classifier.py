"""Quality classifier: a regularised quadratic discriminant over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from townsquare.llm import profile, texts

#: Shares of the pooled covariance and of its diagonal that each class covariance is shrunk towards.
POOLED, DIAGONAL = 0.2, 0.05
#: Lowest score that counts as good quality.
GOOD = 0.3

SCORED = "doc_id long, score double"


def statistics() -> list[Column]:
    """Transformed statistics of a profile, roughly normal within a class; all defined for an empty text."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    share = lambda top, bottom: F.sqrt(top / bottom)
    classes = [F.get("char_classes", F.lit(profile.CLASSES.index(c))) for c in ("upper", "digit", "stop", "mark", "symbol")]
    common = F.aggregate("common_words", F.lit(0), lambda a, b: a + b)
    return [
        F.log1p("n_words"),
        F.log(chars / words),
        F.log(words / F.greatest(F.col("n_lines"), F.lit(1))),
        *(share(c, chars) for c in classes),
        share(common, words),
        share(F.col("n_dup_lines"), F.greatest(F.col("n_lines"), F.lit(1))),
        share(F.col("n_repeat_words"), words),
        share(F.col("n_distinct_words"), words),
    ]


@dataclass
class Discriminant:
    """Two Gaussian classes with their means, Cholesky factors and log weights (share of rows, determinant)."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 from the difference of the log densities."""
        logs = [
            weight - 0.5 * np.square(np.linalg.solve(factor, (values - mean).T)).sum(axis=0)
            for mean, factor, weight in zip(self.means, self.factors, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(rows: DataFrame) -> Discriminant:
    """Learns from rows of (values, label): one aggregation brings a count, sums and products per class.

    A class without rows takes the pooled mean, so an unlabelled table still gives a model: with no
    labels at all every score is 0.5.
    """
    size = len(statistics())
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    value = [F.get("values", F.lit(i)) for i in range(size)]
    found = (
        rows.groupBy("label")
        .agg(F.count("*").alias("n"), F.array(*map(F.sum, value)).alias("sums"), F.array(*(F.sum(value[i] * value[j]) for i, j in pairs)).alias("products"))
        .collect()
    )
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in found:
        counts[row.label], sums[row.label] = row.n, row["sums"]
        for (i, j), product in zip(pairs, row.products, strict=True):
            products[row.label, i, j] = products[row.label, j, i] = product
    safe = np.maximum(counts, 1)
    means = np.where(counts[:, None] > 0, sums / safe[:, None], sums.sum(0) / max(counts.sum(), 1))
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / max(counts.sum(), 1)
    spread = np.diag(np.maximum(np.diag(pooled), 1e-4))
    own = scatter / safe[:, None, None]
    covariances = (1 - DIAGONAL) * ((1 - POOLED) * own + POOLED * pooled) + DIAGONAL * spread
    factors = np.linalg.cholesky(covariances)
    priors = np.log((counts + 1) / (counts.sum() + 2))
    return Discriminant(means, factors, priors - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from GOOD on).

    Learns from every labelled document but the held-out fifth. A null or empty text is scored
    from its zero counts; null labels are left out.
    """
    counts = profile.profiles(docs, id_col, text_col)
    rows = texts.stored(docs.sparkSession, counts.select("doc_id", F.array(*statistics()).alias("values")), "quality-statistics")
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label"))
    model = fit(rows.where(~texts.held_out(F.col("doc_id"))).join(known.where("label IN (0, 1)"), "doc_id"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(values))], ["doc_id", "score"])

    return rows.mapInArrow(apply, SCORED).select(
        "doc_id", F.coalesce(texts.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores all documents of a table folder by its quality labels."""
    return score(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
