"""The words that set texts about a brand apart from all others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.functions.text import mentions

#: A word is a longest run of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_counts(texts: DataFrame, brands: Sequence[str]) -> DataFrame:
    """``(word, texts, mentions)``: how many texts have a word, in all and by brand mentioned.

    Each text counts once for a word. The empty word stands for the text itself, so its row holds the totals.
    """
    words = F.array_append(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))), F.lit(""))
    named = F.array(*(mentions(F.col("text"), brand) for brand in brands))
    rows = texts.where("text IS NOT NULL").select(named.alias("named"), F.explode(words).alias("word"))
    by_brand = [F.count_if(F.get("named", F.lit(i))) for i in range(len(brands))]
    return rows.groupBy("word").agg(F.count("*").alias("texts"), F.array(*by_brand).alias("mentions"))


def log_likelihood(both: Column, word: Column, brand: Column, everything: Column) -> Column:
    """G² of the two-by-two table of word against mention, from the joint count, the two margins and the total."""

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * everything / (row * column))).otherwise(0.0)

    return 2 * (
        cell(both, word, brand)
        + cell(word - both, word, everything - brand)
        + cell(brand - both, everything - word, brand)
        + cell(everything - word - brand + both, everything - word, everything - brand)
    )


def characteristic_words(counts: DataFrame, brands: Sequence[str], top: int) -> DataFrame:
    """``(brand, word, mentions, texts, score)``: each brand's ``top`` words by G², from stored ``word_counts``.

    Only words that are commoner in its texts than in all count. Its own words, and words with its name inside, are left out.
    """
    total = counts.where("word = ''").first()
    if total is None:  # no texts at all
        total = {"texts": 0, "mentions": [0] * len(brands)}
    listed = F.array(*(
        F.struct(F.lit(brand).alias("brand"), F.get("mentions", F.lit(i)).alias("mentions"), F.lit(total["mentions"][i]).cast("long").alias("mentioning"))
        for i, brand in enumerate(brands)
    ))
    everything = F.lit(total["texts"]).cast("double")
    own = F.array_contains(F.regexp_extract_all(F.lower("brand"), F.lit(WORD), F.lit(0)), F.col("word")) | F.col("word").contains(F.lower("brand"))
    scored = (
        counts.where("word <> ''")
        .select("word", "texts", F.inline(listed))
        .where((F.col("mentions") * everything > F.col("texts") * F.col("mentioning")) & ~own)
        .withColumn("score", log_likelihood(*(F.col(c).cast("double") for c in ("mentions", "texts", "mentioning")), everything))
    )
    best = Window.partitionBy("brand").orderBy(F.desc("score"), "word")
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).select("brand", "word", "mentions", "texts", "score")
