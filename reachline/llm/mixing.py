"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the
corpus as it is, 0 gives every source the same weight. The exponent is bisected
to meet a target, and the weights are then realised exactly: each source is read
in a fixed random order, in blocks, for as many whole passes as its budget has,
and up to one document in the last.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.llm.common import stored, words

#: Exponents tried in one job: five bisection steps at once.
GRID = 32
ROUNDS = 4
#: Documents in a block, on average, and bits for a document's place in its block.
BLOCK = 4096
PLACE_BITS = 24


def draw_key(seed: int) -> Column:
    """A document's place in its source's random order, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 2)


def find_exponent(sources: DataFrame, max_repetition: float | None, min_entropy: float | None) -> float:
    """The exponent in [0, 1] nearest to 0 at which no source is read more than
    ``max_repetition`` times while the least repeated one is read once; or, with
    ``min_entropy``, the one nearest to 1 at which the weights' entropy reaches
    that share of its maximum. ``sources`` has a positive ``share`` per source."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        e = F.col("e")
        raised = F.exp(e * F.log("share"))
        found = (sources.select("share", F.explode(F.array(*[F.lit(x) for x in tried])).alias("e")).groupBy("e").agg(
            F.sum(raised).alias("total"), F.sum(raised * e * F.log("share")).alias("inner"),
            (F.max((e - 1) * F.log("share")) - F.min((e - 1) * F.log("share"))).alias("spread"),
            F.count("*").alias("n")).collect())
        if min_entropy is not None:
            fits = [r.e for r in found if log(r.total) - r.inner / r.total >= min_entropy * log(r.n) - 1e-12]
            best = max(fits, default=0.0)
            low, high = best, min(1.0, best + (high - low) / GRID)
        else:
            fits = [r.e for r in found if r.spread <= log(max_repetition) + 1e-12]
            best = min(fits, default=1.0)
            low, high = max(0.0, best - (high - low) / GRID), best
    return low if min_entropy is not None else high


def source_budgets(docs: DataFrame, max_repetition: float = 1.5, min_entropy: float | None = None,
                   budget: int | None = None, seed: int = 42) -> DataFrame:
    """One row per source: ``tokens`` it has, its target ``weight``, ``passes`` to
    read it in full, and ``cut``, the last ``draw_key`` of one more, partial pass
    (-1: none). A block is a range of ``width`` keys. ``budget`` is the number of tokens to draw; by default the fewest
    with which every source is read at least once, so that no text is lost.
    Sources without a single word have weight 0 and are read once."""
    rows = stored(docs.select("source", draw_key(seed).alias("key"), F.size(words(F.col("text"))).alias("tokens")),
                  "mixing")
    total = rows.agg(F.count("*").alias("n"), F.sum("tokens").alias("tokens")).first()
    per_source = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    if not total.tokens:
        return per_source.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1).cast("long").alias("passes"),
                                 F.lit(-1).cast("long").alias("cut"), F.lit(1 << 62).alias("width"))
    sources = stored(per_source.select("source", "tokens", (F.col("tokens") / total.tokens).alias("share")), "sources")
    exponent = find_exponent(sources.where("share > 0"), max_repetition, min_entropy)
    raised = F.when(F.col("share") > 0, F.exp(exponent * F.log("share"))).otherwise(0.0)
    sums = sources.agg(F.sum(raised).alias("total"),
                       F.max(F.when(F.col("share") > 0, F.col("tokens") / raised)).alias("once")).first()
    drawn = budget / sums.total if budget is not None else sums.once
    # A part of a token less or more is rounding.
    wanted = F.when(F.col("tokens") > 0, F.round(raised * drawn)).otherwise(0.0)
    sources = sources.select(
        "source", "tokens", (raised / sums.total).alias("weight"),
        F.when(F.col("tokens") > 0, F.floor(wanted / F.col("tokens"))).otherwise(1).cast("long").alias("passes"),
        F.when(F.col("tokens") > 0, F.pmod(wanted.cast("long"), F.col("tokens"))).otherwise(0).alias("rest"))

    # The partial pass ends inside one block: find it by the blocks' sums, then the place in it.
    width = (1 << 62) // max(1, total.n // BLOCK) + 1
    block = F.floor(F.col("key") / F.lit(width)).cast("long")
    blocks = rows.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("held"))
    so_far = F.sum("held").over(Window.partitionBy("source").orderBy("block"))
    last = (blocks.withColumn("before", so_far - F.col("held"))
            .join(sources.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where("before < rest and rest <= before + held").select("s", F.col("block").alias("b"), "before", "rest"))
    running = F.sum("tokens").over(Window.partitionBy("s", "b").orderBy("key"))
    cut = (rows.join(last, F.col("source").eqNullSafe(F.col("s")) & (block == F.col("b")))
           .withColumn("running", running).where(F.col("before") + F.col("running") >= F.col("rest"))
           .groupBy("s").agg(F.min("key").alias("cut")))
    return stored(sources.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "tokens", "weight", "passes", F.coalesce("cut", F.lit(-1)).alias("cut"), F.lit(width).alias("width")),
        "budgets")


def mix_sources(docs: DataFrame, max_repetition: float = 1.5, min_entropy: float | None = None,
                budget: int | None = None, seed: int = 42) -> DataFrame:
    """The documents drawn for a mixture, once for every time they are read, with
    all their columns and ``mix_pass`` and ``mix_order``: read in the order of
    both, the sources are interleaved and each pass is a new order of blocks.

    Documents without a source form a source of their own. Rows with the same id
    are drawn together. Columns of ``docs`` named ``mix_pass`` or ``mix_order`` are replaced.
    """
    budgets = source_budgets(docs, max_repetition, min_entropy, budget, seed).alias("budgets")
    docs = docs.drop("mix_pass", "mix_order")
    names = [F.col(f"docs.`{c}`") for c in docs.columns]
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("docs.doc_id")), 2)
    reads = F.col("budgets.passes") + F.when(key <= F.col("budgets.cut"), 1).otherwise(0)
    turns = F.when(reads > 0, F.sequence(F.lit(0), reads.cast("int") - 1))
    drawn = docs.alias("docs").join(budgets, F.col("docs.source").eqNullSafe(F.col("budgets.source"))).select(
        *names, F.explode(turns).alias("mix_pass"), F.struct(
            F.floor(key / F.col("budgets.width")).alias("block"),
            (key % F.col("budgets.width") / F.col("budgets.width") * (1 << PLACE_BITS)).cast("long").alias("place")).alias("mix_order"))
    # Blocks in a new random order for each pass; documents in a fixed one within their block.
    block = F.xxhash64(F.lit(seed), F.col("mix_pass"), F.col("source"), F.col("mix_order.block"))
    return drawn.withColumn("mix_order", F.shiftleft(F.shiftright(block, PLACE_BITS), PLACE_BITS) + F.col("mix_order.place"))
