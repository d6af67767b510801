"""Linking the records of one file to those of another that describe the same people,
despite misspelt names and changed contact details.

Two records are compared field by field. How often strangers agree in a field follows
from how common its values are; how often records of one person agree is learned from the
data by expectation-maximisation. Together they give each pair a probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.functions import email_norm, norm_lower, parse_date_any, phone_digits
from reachline.sources.files import stored

#: What is compared. The letters of a last name, sorted, stay the same when some are swapped.
FIELDS = ["first_name", "last_name", "email", "phone", "born", "city"]
#: Any of these in common makes two records candidates.
BLOCKS = [["phone"], ["email"], ["born", "first_name"], ["born", "letters"]]
#: Candidate pairs of one block; a larger one is split by names and city, and what is still
#: larger is shared by too many people to tell who is who.
BLOCK_PAIRS = 10_000
#: Agreement of two values: none, close, same. A missing value says nothing.
LEVELS = 3
ROUNDS = 50


def comparable(people: DataFrame, id_col: str) -> DataFrame:
    """``id`` and the compared fields in one form: text in lower case with single blanks, phone
    numbers of ten digits or more, dates of birth as dates or, in an unknown layout, as text."""
    plain = lambda c: norm_lower(F.regexp_replace(c, r"\s+", " "))
    digits = phone_digits("phone")
    rows = people.select(
        F.col(id_col).alias("id"), plain("first_name").alias("first_name"), plain("last_name").alias("last_name"),
        F.when(email_norm("email").contains("@"), email_norm("email")).alias("email"),
        F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).alias("phone"),
        F.coalesce(parse_date_any("dob").cast("string"), F.when(F.col("dob").rlike("[0-9]{4}"), plain("dob"))).alias("born"), plain("city").alias("city"))
    return rows.withColumn("letters", F.array_join(F.array_sort(F.split("last_name", "")), "")) \
        .withColumn("alike", F.xxhash64(*FIELDS))


def candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``l``, ``r``) of ids that share a block."""
    def keys(df: DataFrame, extra: list[str]) -> DataFrame:
        key = lambda fields: F.when(~F.greatest(*[F.col(f).isNull() for f in [*fields, fields[0]]]),
                                    F.xxhash64(F.lit("/".join(fields)), *fields, *[F.coalesce(f, F.lit("")) for f in extra]))
        return df.select("id", F.posexplode(F.array(*[key(b) for b in BLOCKS])).alias("block", "key")).where("key is not null")

    def shared(extra: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
        a, b = stored(keys(left, extra), "blocks"), stored(keys(right, extra), "blocks")
        sizes = a.groupBy("key").agg(F.count("*").alias("n")).join(b.groupBy("key").agg(F.count("*").alias("m")), "key")
        return a, b, sizes.select("key", (F.col("n") * F.col("m") <= BLOCK_PAIRS).alias("small"))

    def pairs(a: DataFrame, b: DataFrame, sizes: DataFrame) -> DataFrame:
        good = sizes.where("small").select("key")
        return a.join(good, "key").select("key", F.col("id").alias("l")).join(
            b.select("key", F.col("id").alias("r")), "key").select("l", "r")

    a, b, sizes = shared([])
    found = pairs(a, b, sizes)
    if not sizes.where("not small").isEmpty():
        found = found.unionAll(pairs(*shared(["first_name", "letters", "city"])))
    return found.distinct()


def agreement(field: str) -> Column:
    """0 to 2 for a pair's values of a field; -1 if one is missing."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    close = F.lit(False)
    if field == "last_name":
        close = (F.col("a.letters") == F.col("b.letters")) | ((F.length(a) > 4) & (F.levenshtein(a, b) <= 1))
    elif field == "first_name":
        close = (F.length(a) > 3) & (F.levenshtein(a, b) <= 1)
    return F.when(a.isNull() | b.isNull(), -1).when(a == b, 2).when(close, 1).otherwise(0).alias(field)


def strangers(left: DataFrame, right: DataFrame) -> np.ndarray:
    """How often records of different people reach each level, by the values' frequencies."""
    chance = []
    for field in [*FIELDS, "letters"]:
        count = lambda df, n: df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias(n))
        a, b = count(left, "n"), count(right, "m")
        total = a.agg(F.sum("n")).first()[0], b.agg(F.sum("m")).first()[0]
        both = a.join(b, field).agg(F.sum(F.col("n").cast("double") * F.col("m"))).first()[0]
        chance.append(((both or 0.0) + 0.5) / (total[0] * total[1] + 1.0) if all(total) else 0.5)
    same = np.array(chance[:-1])
    close = np.maximum(same * 0.2, 1e-9)
    close[FIELDS.index("last_name")] = max(chance[-1] - same[FIELDS.index("last_name")], same[FIELDS.index("last_name")] * 0.2)
    return np.stack([1 - same - close, close, same], axis=1)


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float) -> np.ndarray:
    """Odds that pairs with each pattern of agreement are one person.

    Starts from the guess that one person's records mostly agree, then alternates
    between the pairs' odds and how often linked pairs agree."""
    agree = np.tile([0.05, 0.05, 0.9], (len(FIELDS), 1))
    matches, known = counts.sum() / 2, patterns >= 0
    for _ in range(ROUNDS):
        weight = np.where(known, np.log(agree / chance)[np.arange(len(FIELDS)), patterns], 0).sum(axis=1)
        odds = np.exp(weight) * matches / max(all_pairs - matches, 1.0)
        linked = counts * odds / (1 + odds)
        matches = max(linked.sum(), 1e-6)
        # One pair's worth of the first guess keeps levels possible that were never seen.
        held = np.stack([(linked[:, None] * (patterns == level)).sum(axis=0) for level in range(LEVELS)], axis=1)
        held += [0.05, 0.05, 0.9]
        agree = held / held.sum(axis=1, keepdims=True)
    return odds


def link_records(left: DataFrame, right: DataFrame, id_col: str = "external_id", least: float = 0.8) -> DataFrame:
    """For each record of ``right`` the one of ``left`` that is the same person, if any.

    Both have an id and ``first_name``, ``last_name``, ``email``, ``phone``, ``dob`` and ``city``. Result, one
    row per ``right`` row: its id, ``matched_id`` and ``probability``, both NULL if no link reaches
    ``least``. A record is linked to its best partner only if that has no better one itself.

    Records that are alike in all fields are compared once. Only counts per pattern of
    agreement (a few hundred) reach the driver."""
    a, b = stored(comparable(left, id_col), "linkage"), stored(comparable(right, id_col), "linkage")
    once = lambda df: df.groupBy("alike", "letters", *FIELDS).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    one_a, one_b = stored(once(a), "linkage"), stored(once(b), "linkage")
    compared = stored(candidates(one_a, one_b).join(one_a.alias("a"), F.col("l") == F.col("a.id")).join(
        one_b.alias("b"), F.col("r") == F.col("b.id")).select(
        "l", F.col("b.alike").alias("r"), F.col("a.copies").alias("copies"), *map(agreement, FIELDS)), "compared")
    seen = compared.groupBy(*FIELDS).count().collect()
    nothing = F.lit(None)
    if not seen:
        return right.select(id_col, nothing.cast("string").alias("matched_id"), nothing.cast("double").alias("probability"))
    patterns = np.array([[r[f] for f in FIELDS] for r in seen])
    odds = learn_weights(patterns, np.array([r["count"] for r in seen], float), strangers(a, b), float(a.count()) * b.count())
    weights = left.sparkSession.createDataFrame([(*p, float(o)) for p, o in zip(patterns.tolist(), odds)],
                                                ", ".join(f"{f} int" for f in FIELDS) + ", odds double")
    # The odds of all partners compete for a record; each of several alike ones has its own share.
    rivals = F.sum(F.col("odds") * F.col("copies")).over(Window.partitionBy("r"))
    best = lambda side, other: F.row_number().over(Window.partitionBy(side).orderBy(F.desc("odds"), other)) == 1
    links = compared.join(F.broadcast(weights), FIELDS).withColumn("probability", F.col("odds") / (1 + rivals)) \
        .withColumns({"first_l": best("l", "r"), "first_r": best("r", "l")}) \
        .where(F.col("first_l") & F.col("first_r") & (F.col("probability") >= least)).select("l", "r", "probability")
    return b.join(links, F.col("alike") == F.col("r"), "left").select(
        F.col("id").alias(id_col), F.col("l").alias("matched_id"), "probability")
