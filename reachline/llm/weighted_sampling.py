"""Document fingerprints by consistent weighted sampling.

A document is its words with their counts. For each of ``SAMPLES`` samples, every
word gets a value from Gamma-distributed numbers that depend on the word alone,
scaled by its count; the smallest value is the sample. Two documents get the same
one with a probability equal to their generalised Jaccard similarity (sum of
smaller counts over sum of larger), so the share of equal samples estimates it.

For a word of weight w, r ~ Gamma(2, 1) and b uniform give the step
t = floor(ln w / r + b) and the value c exp(-r (t + 1 - b)) with c ~ Gamma(2, 1). One
64-bit hash of the word and the sample's number holds r, b and c.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.llm.common import words

SAMPLES = 48
#: Hex digits kept of each sample; different samples agree by chance once in 65,536.
DIGITS = 4
#: Gamma(2, 1) quantile at u is s P(s) / Q(s) with s = sqrt(2 u), within 2 %.
NUMERATOR = [1.00206, -1.54187, 0.70441, -0.08139]
DENOMINATOR = [1.0, -1.85834, 1.13431, -0.22646]


def uniform(h: Column, shift: int, bits: int) -> Column:
    """A number strictly between 0 and 1 from some bits of a hash."""
    return (F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -bits)


def polynomial(parts: list[float], s: Column) -> Column:
    total = F.lit(parts[-1])
    for p in reversed(parts[:-1]):
        total = total * s + F.lit(p)
    return total


def gamma(u: Column) -> Column:
    """Quantile of Gamma(2, 1)."""
    s = F.sqrt(u + u)
    return s * polynomial(NUMERATOR, s) / polynomial(DENOMINATOR, s)


def word_weights(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(``keys``, ``word`` as a hash, ``weight``) for every different word of a text;
    a text without words has one row with null. Sorted hashes put equal words side
    by side, so counting them needs no grouping of rows."""
    hashed = docs.select(*keys, F.sort_array(F.transform(words(F.col(text)), lambda w: F.xxhash64(w))).alias("h"))
    starts = F.filter(F.sequence(F.lit(0), F.size("h") - 1), lambda i: (i == 0) | (F.get("h", i - 1) != F.get("h", i)))
    runs = hashed.select(*keys, "h", F.when(F.size("h") > 0, F.concat(starts, F.array(F.size("h")))).alias("s"))
    each = runs.select(*keys, "h", "s", F.explode_outer(F.sequence(F.lit(0), F.size("s") - 2)).alias("j"))
    return each.select(*keys, F.get("h", F.get("s", "j")).alias("word"),
                       (F.get("s", F.col("j") + 1) - F.get("s", "j")).cast("double").alias("weight"))


def signatures(weights: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``signature``, an array of ``samples`` hex strings, for each ``keys``. The
    samples of a document without words are all empty strings."""
    scaled = weights.select(*keys, "word", F.log("weight").alias("log_weight"))

    def smallest(i: int) -> Column:
        h = F.xxhash64("word", F.lit(i))
        r, b, c = gamma(uniform(h, 0, 16)), uniform(h, 16, 16), gamma(uniform(h, 32, 32))
        return F.min(c * F.exp(r * (b - F.lit(1.0) - F.floor(F.col("log_weight") / r + b))))

    lowest = scaled.groupBy(*keys).agg(*[smallest(i).alias(f"s{i}") for i in range(samples)])
    digits = lambda c: F.when(c.isNull(), "").otherwise(
        F.lpad(F.lower(F.hex(F.xxhash64(c).bitwiseAND(F.lit((1 << 4 * DIGITS) - 1)))), DIGITS, "0"))
    return lowest.select(*keys, F.array(*[digits(F.col(f"s{i}")) for i in range(samples)]).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two signatures."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.size(a)


def fingerprints(docs: DataFrame, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``signature``. Null texts count as empty."""
    rows = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"), F.col(text_col).alias("_text"))
    return signatures(word_weights(rows, [id_col, "_row"], "_text"), [id_col, "_row"], samples).select(id_col, "signature")


def with_next(docs: DataFrame) -> DataFrame:
    """Each document with the text of the one with the next higher id; the last one
    gets that of the first.

    Ids are cut into ranges (``bucket``) of about equal size, in which ``place`` is
    the order. The first document of every range is also sent to the range before,
    as a ``guest`` that follows the last, so no range has to see another. Null ids
    come first; rows with the same id are ordered by text.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select("doc_id", key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    bucket = F.size(F.filter(cuts, lambda c: c < F.col("key")))
    docs = docs.select("*", bucket.alias("bucket"))
    firsts = docs.groupBy("bucket").agg(F.min("key").alias("first")).orderBy("bucket").collect()
    if not firsts:
        return docs.select("bucket", F.lit(1).alias("place"), F.lit(0).alias("guest"), "doc_id", "text", F.col("text").alias("next_text"))
    before = {b["first"]: a["bucket"] for a, b in zip([firsts[-1], *firsts[:-1]], firsts)}
    ahead = F.create_map(*[F.lit(x) for first, b in before.items() for x in (first, b)])
    sent = docs.select("doc_id", "key", "text", F.explode(F.array_compact(F.array(
        F.struct(F.lit(0).alias("guest"), F.col("bucket").alias("bucket")),
        F.when(F.element_at(ahead, F.col("key")).isNotNull(), F.struct(
            F.lit(1).alias("guest"), F.element_at(ahead, F.col("key")).alias("bucket")))))).alias("to")).select(
        "doc_id", "key", "text", "to.*")
    order = Window.partitionBy("bucket").orderBy("guest", "key", "text")
    return sent.select("bucket", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
                       F.lead("text").over(order).alias("next_text"))
