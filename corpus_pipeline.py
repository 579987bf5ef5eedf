"""Cleans a document table and packs it for training: python corpus_pipeline.py TABLES OUTPUT.

Each stage works on everything the one before kept. Its result is written before the next starts, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from townsquare.llm import exact_dedup, near_dedup, packing, secrets, texts, toxicity


#: Column that tells a stage's rows apart; ids may be missing or repeated.
ROW = "pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row. `docs` is a stored table, so a task that runs again gives the same numbers."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents except those whose number is the doc_id of a rejected row."""
    return rows.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents with a toxic sentence, as learned from the labels table."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rows = numbered(docs)
    return without(rows, toxicity.apply_model(rows, model, ROW).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one of each set of equal texts."""
    rows = numbered(docs)
    return without(rows, exact_dedup.exact_groups(rows, ROW).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    rows = numbered(docs)
    return without(rows, near_dedup.groups(rows, ROW).where("NOT kept"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces secrets in the texts; no document is left out."""
    return secrets.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Says where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = texts.stored(spark, stage(spark, docs, tables), f"pipeline-{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
