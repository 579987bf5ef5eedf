"""Secret scans: credentials by their form, and further strings that look random.

Strings that no known form covers are put through a battery of randomness tests. Everything is
built from SQL functions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from townsquare.llm import texts

#: Kind of secret: pattern, group whose length counts, least length. In order of listing.
FORMS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*FORMS, "random"]

#: Strings that are tested for randomness, and the alphabets they may be written in, smallest first.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "^[0-9A-F]+$": DIGITS + UPPER[:6],
    "^[A-Z2-7]+$": UPPER + DIGITS[2:8],
    "^[a-z0-9]+$": DIGITS + LOWER,
    "^[A-Z0-9]+$": DIGITS + UPPER,
    "^[A-Za-z0-9]+$": DIGITS + UPPER + LOWER,
    "^": DIGITS + UPPER + LOWER + "+/_-",
}
SYMBOLS = DIGITS + UPPER + LOWER + "+/_-"
#: Two ways to sort characters, by position in SYMBOLS. Words keep to one kind for long, and alternate vowels with others.
KINDS_OF_SYMBOL = "0" * 10 + "A" * 26 + "a" * 26 + "+" * 4
VOWELS = "".join("v" if symbol in "AEIOUaeiou" else "-" for symbol in SYMBOLS)
#: Strings of 2^n to 2^(n+1) - 1 characters form class n; the last class holds all longer ones.
LENGTH_CLASSES = 11
#: Largest share of false reports among the reported random strings of a length class.
FALSE_REPORTS = 0.1
#: A string is never reported if fewer of the truly random ones look so much like text.
LEAST_P = 0.02


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Every leftmost non-overlapping match: start and end in code points, and the string of a group.

    What lies between the matches is what splitting by the pattern leaves, so their lengths add up
    to the positions. Texts without a match aren't split.
    """
    ranges = "CAST(array() AS array<struct<start: int, end: int, string: string>>)"

    def walk(found: Column) -> Column:
        strings = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        parts = F.arrays_zip(found.alias("whole"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("before"), strings.alias("string"))

        def step(a: Column, x: Column) -> Column:
            start = a["at"] + F.length(x["before"])
            end = start + F.length(x["whole"])
            return F.struct(end.alias("at"), F.concat(a["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["string"].alias("string")))).alias("out"))

        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.expr(ranges).alias("out")), step)["out"]

    return texts.let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, walk(found)).otherwise(F.expr(ranges)))


def form_spans(text: Column, kind: str) -> Column:
    """Matches of one form; too short ones are dropped after matching."""
    pattern, group, least = FORMS[kind]
    return F.transform(
        F.filter(matches(text, pattern, group), lambda m: F.length(m["string"]) >= least),
        lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")),
    )


def change_law(alphabet: str, sorts: str) -> tuple[float, float]:
    """How often neighbours in a random string are of different sorts, and the covariance of two such changes in a row."""
    counts = Counter(sorts[SYMBOLS.index(symbol)] for symbol in alphabet)
    shares = [n / len(alphabet) for n in counts.values()]
    change = 1 - sum(p * p for p in shares)
    return change, sum(p * (1 - p) ** 2 for p in shares) - change**2


def distance_from_random(string: Column, encoding: Column) -> Column:
    """Fisher's sum of three randomness tests; about chi-squared with 6 degrees of freedom if random.

    The tests: chi-squared of the characters' counts, number of runs of one kind of character
    (digits, capitals, small letters, signs), and serial correlation of vowels. What they expect
    depends on the string's encoding, an index into ENCODINGS.
    """
    n = F.length(string).cast("double")
    given = lambda values: F.get(F.array(*(F.lit(float(value)) for value in values)), encoding)
    alphabets = list(ENCODINGS.values())
    k = given(map(len, alphabets))
    without = lambda part: (n - F.length(F.replace(string, part, F.lit("")))).cast("double")
    squares = F.aggregate(F.array_distinct(F.split(string, "(?!^)")), F.lit(0.0), lambda a, c: a + F.pow(without(c), F.lit(2)))
    uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2.0 * (k - 1))

    def changes(sorts: str) -> Column:
        """Deviation of the number of changes from what a random string has."""
        sorted_string = F.call_function("translate", string, F.lit(SYMBOLS), F.lit(sorts))
        seen = F.length(F.regexp_replace(sorted_string, r"(.)\1+", "$1")) - 1
        rates, together = zip(*(change_law(alphabet, sorts) for alphabet in alphabets), strict=True)
        rate = given(rates)
        return (seen - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate) + 2 * (n - 2) * given(together))

    # Close to -2 ln p of a normal deviate z.
    evidence = lambda z: z * z + F.log1p(2 * z * z)
    return evidence(F.greatest(uniform, F.lit(0.0))) + evidence(changes(KINDS_OF_SYMBOL)) + evidence(changes(VOWELS))


def random_candidates(text: Column) -> Column:
    """Strings with letters and digits that may be secrets: start, end and log10 p (0 down to -30) of being random."""
    mixed = F.filter(matches(text, CANDIDATE), lambda m: m["string"].rlike("[0-9]") & m["string"].rlike("[A-Za-z]"))

    def tested(x: Column) -> Column:
        encoding = F.lit(None)
        for number, form in reversed(list(enumerate(ENCODINGS))):
            encoding = F.when(x["string"].rlike(form), F.lit(number)).otherwise(encoding)
        half = texts.let(encoding, lambda number: distance_from_random(x["string"], number) / 2)
        log_p = texts.let(half, lambda h: (F.log1p(h + h * h / 2) - h) / F.log(F.lit(10.0)))
        return F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.greatest(log_p, F.lit(-30.0)).alias("log_p"),
            F.least(F.floor(F.log2(F.length(x["string"]))), F.lit(LENGTH_CLASSES - 1)).cast("int").alias("length_class"),
        )

    return F.transform(mixed, tested)


def text_limits(candidates: DataFrame) -> dict[int, float]:
    """For each length class the log10 p up to which a string counts as text, so that few reports are false.

    p of truly random strings is spread evenly, while text gathers at low p. The emptiest upper part
    of the range therefore bounds how many candidates are random, and all that a limit lets through
    beyond their share is false. The shorter a string, the weaker the evidence, so lengths are judged
    apart. p is counted in steps of a twentieth of its logarithm: some 40 counts a class, whatever the
    number of candidates.
    """
    first = math.ceil(20 * math.log10(LEAST_P))
    step = F.greatest(F.ceil(F.col("c.log_p") * 20), F.lit(first)).cast("int").alias("step")
    counts = defaultdict(Counter)
    for row in candidates.select(F.explode("candidates").alias("c")).groupBy("c.length_class", step).count().collect():
        counts[row.length_class][row.step] = row["count"]
    limits = {}
    for length_class, found in counts.items():
        above = {s: sum(n for step, n in found.items() if step > s) for s in range(first, 0)}
        share = {s: 1 - 10 ** (s / 20) for s in above}
        random = min((above[s] + 1) / share[s] for s in above if share[s] > 0.3)
        limits[length_class] = min((s / 20 for s in above if above[s] * (1 - FALSE_REPORTS) <= random * share[s]), default=0.0)
    return limits


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: bool = False) -> DataFrame:
    """One row per document: doc_id, base and spans, both sorted arrays of (start, kind, end).

    `base` holds what FORMS find, `spans` also the strings that pass as random; kinds are indices
    into KINDS, positions count code points and ends are exclusive. With `keep` all columns of
    `docs` follow in the struct `row`. A null or empty text has no spans.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        F.array_sort(F.concat(*(form_spans(text, kind) for kind in FORMS))).alias("base"),
        random_candidates(text).alias("candidates"),
        *([F.struct(*(docs[c] for c in docs.columns)).alias("row")] if keep else []),
    )
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    rows = texts.stored(docs.sparkSession, rows.withColumn("candidates", apart), "secret-spans")
    limits = text_limits(rows)
    by_class = F.array(*(F.lit(float(limits.get(length_class, 0))) for length_class in range(LENGTH_CLASSES)))
    random = F.transform(
        F.filter("candidates", lambda c: c["log_p"] > F.get(by_class, c["length_class"])),
        lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["end"].alias("end")),
    )
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("spans"), *(["row"] if keep else []))


def written(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, a count per form, base_sha256 (of the forms' spans) and spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find(docs, id_col, text_col).select(
        "doc_id", *map(count, FORMS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret's characters replaced by `[secret]`; overlapping ones by a single mark."""
    text = F.col("row")[text_col]
    walked = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"])
            .otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("[secret]")))
            .alias("out"),
        ),
    )
    clean = F.when(F.size("spans") == 0, text).otherwise(F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text))))
    found = find(docs, id_col, text_col, keep=True)
    return found.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Scans all documents of a table folder."""
    return report(spark.read.parquet(f"{tables}/documents.parquet"))
