"""Exact deduplication: which row stays of every set of equal texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from townsquare.llm import texts

#: The same result, for comparison on small tables.
EXACT_DEDUP_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
     g AS (SELECT text, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY text)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM d JOIN g USING (text)
"""


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows are grouped by a 128-bit content hash and, inside it, by the text itself, so a hash
    collision can't merge different texts. Grouping sums up each map task's copies before the
    shuffle: a text that fills a third of the table costs one row per task. Only ids and hashes
    are joined back, and adaptive execution splits that join where one hash is frequent.

    The largest id of equal texts stays. A null text counts as empty. Repeated rows with the same
    id count one by one and stay or go together; rows without an id stay only where no copy has one.
    """
    rows = texts.documents(docs, id_col, text_col).withColumns(
        {"content_hash": F.unhex(F.md5("text")), "text_sha256": F.sha2("text", 256)}
    )
    groups = (
        rows.groupBy("content_hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.drop("text")
        .join(groups, ["content_hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Marks the copies among all documents of a table folder."""
    return exact_groups(spark.read.parquet(f"{tables}/documents.parquet"))
