"""Saved-audience membership analytics: overlap, deltas, size estimates and
published runs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window, functions as F

from reachline.operators.common import ts
from reachline.sources.files import stored


def members(memberships: DataFrame) -> DataFrame:
    return memberships.select("segment_id", "customer_id").distinct()


def audience_overlap(memberships: DataFrame, seg_ids: list[int] | None = None) -> DataFrame:
    """Pairwise intersection, shares and Jaccard index of audiences.

    Customers are first collapsed to their (sorted) set of audiences and
    counted per distinct set; pairs are then formed within each distinct set
    and weighted by its count, so no pair is ever emitted per customer. An
    audience's pair with itself is its size, so one scan gives everything."""
    m = memberships if seg_ids is None else memberships.where(F.col("segment_id").isin(*seg_ids))
    sets = m.groupBy("customer_id").agg(F.sort_array(F.collect_set("segment_id")).alias("segs")) \
        .groupBy("segs").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(sets.select("n", F.explode("segs").alias("seg_a"), "segs").select(
        "n", "seg_a", F.explode(F.filter("segs", lambda s: s >= F.col("seg_a"))).alias("seg_b")).groupBy(
        "seg_a", "seg_b").agg(F.sum("n").alias("intersection")), "overlap")
    sizes = lambda side: pairs.where("seg_a = seg_b").select(F.col("seg_a").alias(f"seg_{side}"),
                                                             F.col("intersection").alias(f"size_{side}"))
    j = pairs.where("seg_a < seg_b").join(sizes("a"), "seg_a").join(sizes("b"), "seg_b")
    i = F.col("intersection")
    return j.select("seg_a", "seg_b", "size_a", "size_b", i.cast("bigint").alias("intersection"),
                    (i / F.col("size_a")).alias("share_a"), (i / F.col("size_b")).alias("share_b"),
                    (i / (F.col("size_a") + F.col("size_b") - i)).alias("jaccard"))


def audience_multi_overlap(memberships: DataFrame, segment_ids: list[int]) -> DataFrame:
    """How many members every combination of two or more chosen audiences shares,
    with one row for each audience in it.

    Each customer is reduced to a bit mask of audiences and the masks are counted;
    all combinations are then read off those few counts."""
    ids = sorted(set(segment_ids))
    bits = {s: 1 << i for i, s in enumerate(ids)}
    mask = F.bit_or(F.create_map(*[F.lit(x) for s, b in bits.items() for x in (s, b)])[F.col("segment_id").cast("int")])
    masks = memberships.where(F.col("segment_id").isin(*ids)).groupBy("customer_id").agg(mask.alias("mask")) \
        .groupBy("mask").agg(F.count("*").alias("n"))

    def held(chosen: tuple[int, ...]):
        wanted = F.lit(sum(bits[s] for s in chosen))
        return F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(wanted) == wanted, F.col("n"))), F.lit(0))

    chosen = [c for n in range(1, len(ids) + 1) for c in combinations(ids, n)]
    place = {c: f"c{i}" for i, c in enumerate(chosen)}
    rows = F.array(*[F.struct(
        F.lit("+".join(map(str, c))).alias("combination"), F.lit(s).alias("segment_id"),
        F.col(place[c]).alias("intersection"), F.col(place[s,]).alias("size")) for c in chosen if len(c) > 1 for s in c])
    return masks.agg(*[held(c).alias(name) for c, name in place.items()]).select(F.explode(rows).alias("r")).select(
        "r.*", F.try_divide("r.intersection", "r.size").alias("share"))


def compute_ranks(memberships: DataFrame) -> DataFrame:
    """Each (segment, compute time) with its recency rank (1 = latest). The
    window runs over distinct compute times, a few rows per segment."""
    computes = memberships.select("segment_id", "computed_at").distinct()
    w = Window.partitionBy("segment_id").orderBy(F.col("computed_at").desc())
    return computes.withColumn("rank", F.row_number().over(w))


def audience_membership_delta(memberships: DataFrame) -> DataFrame:
    """Ids to add and remove between each audience's two latest computes."""
    ranks = compute_ranks(memberships).where(F.col("rank") <= 2)
    m = memberships.join(ranks, ["segment_id", "computed_at"]).select("segment_id", "customer_id", "rank").distinct()
    cur = m.where(F.col("rank") == 1).select("segment_id", "customer_id", F.lit(True).alias("cur"))
    prev = m.where(F.col("rank") == 2).select("segment_id", "customer_id", F.lit(True).alias("prev"))
    j = cur.join(prev, ["segment_id", "customer_id"], "full_outer")
    action = F.when(F.col("cur").isNotNull() & F.col("prev").isNull(), "add") \
        .when(F.col("cur").isNull() & F.col("prev").isNotNull(), "remove")
    return j.select("segment_id", "customer_id", action.alias("action")).where(F.col("action").isNotNull())


def audience_size_estimate(memberships: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per audience (HyperLogLog++ sketches
    merged across tasks) with the exact row count."""
    return memberships.groupBy("segment_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_members"),
        F.count(F.lit(1)).alias("exact_rows"))


def latest_members(memberships: DataFrame, segment_id: int | None = None) -> DataFrame:
    """Distinct members of one audience, or of each, at its latest compute time."""
    rows = memberships if segment_id is None else memberships.where(F.col("segment_id") == segment_id)
    last = rows.groupBy("segment_id").agg(F.max("computed_at").alias("computed_at"))
    return members(rows.join(F.broadcast(last), ["segment_id", "computed_at"]))


def read_published(runs: DataFrame, segment_ids: list[int], as_of=None, run_col: str = "computed_at") -> DataFrame:
    """Members of each audience's newest run refreshed on or before as_of.

    The run pointers (one row per audience) are a small aggregate broadcast
    back onto the member rows."""
    r = runs.where(F.col("segment_id").isin(*segment_ids))
    if as_of is not None:
        r = r.where(F.col(run_col) <= ts(as_of))
    pointers = r.groupBy("segment_id").agg(F.max(run_col).alias(run_col))
    return r.join(F.broadcast(pointers), ["segment_id", run_col]).select(
        "segment_id", "customer_id", F.col(run_col).alias("run_at")).distinct()


CORE_EXPORT_FIELDS = ["external_id", "email", "phone", "first_name", "last_name", "last_seen_at"]


def export_audience_rows(member_ids: DataFrame, profiles: DataFrame, attributes: DataFrame | None = None,
                         fields: list[str] | None = None, include_attributes: bool = True,
                         key: str = "external_id") -> DataFrame:
    """Members with chosen core fields, then one column per attribute name
    present, sorted by name. Attribute names are the pivot's column list (a
    small distinct set read first); values are the latest per name."""
    fields = [f for f in (fields or CORE_EXPORT_FIELDS) if f in profiles.columns]
    rows = profiles.join(member_ids.select(key).distinct(), key, "left_semi").select(*fields)
    if not include_attributes or attributes is None:
        return rows
    attrs = attributes.join(member_ids.select(key).distinct(), key, "left_semi")
    names = sorted(r[0] for r in attrs.select("attribute_name").distinct().collect() if r[0] is not None)
    if not names:
        return rows
    latest_vals = attrs.groupBy(key, "attribute_name").agg(
        F.max_by("attribute_value", F.struct("updated_at")).alias("v"))
    wide = latest_vals.groupBy(key).pivot("attribute_name", names).agg(F.first("v"))
    return rows.join(wide, key, "left")


def read_published_run(members: DataFrame, pointers: DataFrame, seg_ids: list[int], run_id: str | None = None,
                       as_of=None) -> DataFrame:
    """Members of published runs: a named run, the newest run refreshed on or
    before ``as_of``, or the run each audience's pointer names. Pointers and
    run metadata are one row per audience and run, broadcast to the members."""
    m = members.where(F.col("seg_id").isin(*seg_ids))
    if run_id is not None:
        return m.where(F.col("run_id") == run_id)
    if as_of is not None:
        runs = pointers.where(F.col("seg_id").isin(*seg_ids) & (F.col("refreshed_at") <= ts(as_of))) \
            .groupBy("seg_id").agg(F.max_by("run_id", "refreshed_at").alias("run_id"))
    else:
        runs = pointers.where(F.col("seg_id").isin(*seg_ids)).select("seg_id", "run_id")
    return m.join(F.broadcast(runs), ["seg_id", "run_id"])


def member_bitmaps(memberships: DataFrame) -> DataFrame:
    """Audiences as bitmaps: one row per audience and range of 32,768 customer ids, with a
    bit for each id that is a member. A few kilobytes stand for thousands of member rows,
    and any combination of audiences can be counted from them exactly."""
    return memberships.groupBy("segment_id", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("members"))


def combine_bitmaps(bitmaps: DataFrame, any_of=(), all_of=()) -> DataFrame:
    """One bitmap per id range with the customers in at least one of ``any_of`` (if given) and
    in each of ``all_of``."""
    of = lambda ids: bitmaps.where(F.col("segment_id").isin(*ids))
    parts = of(all_of).select("bucket", "members")
    if any_of:
        parts = parts.unionByName(of(any_of).groupBy("bucket").agg(F.bitmap_or_agg("members").alias("members")))
    wanted = len(set(all_of)) + bool(any_of)
    return parts.groupBy("bucket").agg(F.count("*").alias("n"), F.bitmap_and_agg("members").alias("members")).where(
        F.col("n") == wanted).drop("n")


def count_members(bitmaps: DataFrame, any_of=(), all_of=(), none_of=()) -> int:
    """Exact number of customers in at least one of ``any_of``, each of ``all_of`` and none of
    ``none_of``, from stored bitmaps alone."""
    total = lambda df: df.agg(F.coalesce(F.sum(F.bitmap_count("members")), F.lit(0))).first()[0]
    chosen = combine_bitmaps(bitmaps, any_of, all_of)
    if not none_of:
        return total(chosen)
    both = chosen.unionByName(combine_bitmaps(bitmaps, any_of=none_of)).groupBy("bucket").agg(
        F.count("*").alias("n"), F.bitmap_and_agg("members").alias("members")).where("n = 2")
    return total(chosen) - total(both)


def send_list(memberships: DataFrame, customers: DataFrame, messages: DataFrame, include: list[int], exclude: list[int],
              as_of, quiet_days: int = 7) -> DataFrame:
    """Every member of an included audience, with the conditions of a mailing as flags:
    ``wanted`` (in no excluded audience), ``reachable`` (an email address that is subscribed and does not
    bounce), ``rested`` (no email within ``quiet_days``), and ``first`` among those with the same address."""
    held = F.array_sort(F.collect_set(F.when(F.col("segment_id").isin(*include), F.col("segment_id").cast("int"))))
    chosen = memberships.where(F.col("segment_id").isin(*include, *exclude)).groupBy("customer_id").agg(
        held.alias("audiences"), (~F.max(F.col("segment_id").isin(*exclude))).alias("wanted")).where(F.size("audiences") > 0)
    recent = messages.where((F.col("channel") == "email") & (F.col("sent_at") <= ts(as_of)) & (
        F.col("sent_at") > ts(as_of) - F.expr(f"INTERVAL {int(quiet_days)} DAYS"))).select(
        F.col("user_id").alias("customer_id"), F.lit(False).alias("rested")).distinct()
    rows = chosen.join(customers.select("customer_id", "email", "email_subscribed", "email_hard_bounce"), "customer_id", "left").join(
        recent, "customer_id", "left")
    reachable = F.col("email").isNotNull() & F.col("email_subscribed") & ~F.col("email_hard_bounce")
    rows = rows.select("customer_id", "email", "audiences", "wanted", F.coalesce(reachable, F.lit(False)).alias("reachable"),
                       F.coalesce("rested", F.lit(True)).alias("rested"))
    good = F.col("wanted") & F.col("reachable") & F.col("rested")
    firsts = rows.where(good).groupBy("email").agg(F.min("customer_id").alias("customer_id")).select(
        "customer_id", F.lit(True).alias("first"))
    return rows.join(firsts, "customer_id", "left").withColumn("first", F.coalesce("first", F.lit(False)))
