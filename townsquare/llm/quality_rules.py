"""Quality rules: documents whose characters and common words are distributed unlike their language's."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from townsquare.llm import profile, texts

#: A document with fewer words fails; its histograms would say little.
MIN_WORDS = 50
#: Largest Jensen-Shannon distance (0 to 1) from the language's reference that is still kept: of the
#: character classes, of the words, and of the words' two parts, common ones and all others. The last
#: is hardly blurred by chance in a short text, so it can be strict about text without common words.
MAX_CHAR_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.45
MAX_SHARE_DISTANCE = 0.16
#: A language with fewer documents is compared with all documents; its own would be compared with themselves.
MIN_LANGUAGE_DOCUMENTS = 20


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, base 2, between a histogram and a reference of shares; null for an empty one."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
    divergence = lambda n: total(F.zip_with(counts, reference, lambda c, q: part(c / n, q) + part(q, c / n))) / 2
    return texts.let(total(counts), lambda n: F.when(n > 0, F.sqrt(F.greatest(divergence(n), F.lit(0.0)))))


def shares(column: str, size: int) -> Column:
    """Each bin's share of a histogram column summed over all rows."""
    sums = [F.sum(F.get(column, F.lit(i))) for i in range(size)]
    return F.transform(F.array(*sums), lambda x: x / F.greatest(reduce(add, sums), F.lit(1)))


def references(profiles: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Shares of character classes and words: of each language with enough documents (lang, chars, words), and of all documents."""
    sizes = {"chars": ("char_classes", len(profile.CLASSES)), "words": ("word_counts", len(profile.COMMON_WORDS) + 1)}
    measures = [shares(*size).alias(name) for name, size in sizes.items()]
    by_language = profiles.groupBy("lang").agg(F.count("*").alias("n"), *measures).where(F.col("n") >= MIN_LANGUAGE_DOCUMENTS).drop("n")
    everything = profiles.agg(*measures).first()
    of_all = {name: F.array(*(F.lit(float(share or 0)) for share in everything[name])) for name in sizes}
    return by_language, of_all


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its counts, distances from its language's reference, base_failed and kept.

    The references are measured over all documents of each language; documents without a language
    share one, and a language with under MIN_LANGUAGE_DOCUMENTS is compared with all documents. Documents under MIN_WORDS words, or with over half of their words in repeated
    three-word windows, fail at once. A null or empty text has no words and fails. Words are
    compared as a histogram of the common ones and a last bin for all others, so a text with few or
    no common words is far from a language that has many.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(docs[id_col].alias("doc_id"), docs[lang_col].alias("lang")).alias("key"), docs[text_col].alias("text")
    )
    # The language travels with the id, so no join back to the documents is needed.
    measured = profile.profiles(rows, "key", "text", key_type="struct<doc_id: long, lang: string>")
    counts = texts.stored(spark, measured.select("doc_id.doc_id", "doc_id.lang", *measured.columns[1:]), "quality-profiles")
    n_common = F.aggregate("common_words", F.lit(0), lambda a, b: a + b)
    others = (F.col("n_words") - n_common).cast("int")
    counts = counts.withColumn("word_counts", F.concat("common_words", F.array(others)))
    by_language, of_all = references(counts)
    usual = F.element_at("words", -1)
    distance = {
        "char_distance": js_distance(F.col("char_classes"), F.col("chars")),
        "word_distance": js_distance(F.col("word_counts"), F.col("words")),
        "share_distance": js_distance(F.array(n_common, others), F.array(1 - usual, usual)),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counts.join(by_language.withColumnRenamed("lang", "reference"), F.col("lang").eqNullSafe(F.col("reference")), "left")
        .withColumns({name: F.coalesce(name, shared) for name, shared in of_all.items()})
        .withColumns(distance)
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (
                ~F.col("base_failed")
                & (F.col("char_distance") <= MAX_CHAR_DISTANCE)
                & (F.col("word_distance") <= MAX_WORD_DISTANCE)
                & (F.col("share_distance") <= MAX_SHARE_DISTANCE)
            ).alias("kept"),
            "char_distance", "word_distance",
        )
    )


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judges all documents of a table folder."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"))
