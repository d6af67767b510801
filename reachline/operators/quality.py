"""Data tests. Each ``check_*`` returns the failing rows; an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reachline.operators.common import ts


def check_not_null(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in any required column."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    out = df.where(cond)
    return out.select(*keep) if keep else out


def check_unique(df: DataFrame, columns: list[str], count_col: str = "occurrences") -> DataFrame:
    """Key values (single or composite) that occur more than once; NULL keys ignored."""
    nonnull = df
    for c in columns:
        nonnull = nonnull.where(F.col(c).isNotNull())
    return nonnull.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_where: Column | None = None, to_where: Column | None = None,
                        count_col: str = "lines") -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with their child row count."""
    c = child if from_where is None else child.where(from_where)
    p = parent if to_where is None else parent.where(to_where)
    keys = p.select(F.col(field).alias(column)).distinct()
    counts = c.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    return counts.join(keys, column, "left_anti")


def check_values(df: DataFrame, column: str, accepted=None, rejected=None, count_col: str = "rows") -> DataFrame:
    """Distinct non-NULL values outside the accepted list (or inside the rejected one)."""
    v = F.col(column)
    cond = ~v.isin(*accepted) if accepted is not None else v.isin(*rejected)
    return df.where(v.isNotNull() & cond).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias(count_col))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows whose value is out of range; NULL passes."""
    v = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((v < F.lit(min_value)) if inclusive else (v <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((v > F.lit(max_value)) if inclusive else (v >= F.lit(max_value)))
    return df.where(v.isNotNull() & bad)


def check_expression(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~F.coalesce(e, F.lit(True)))


def check_not_blank(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Rows whose text is empty (after trimming spaces); NULL is not blank."""
    v = F.col(column)
    return df.where((F.trim(v) if trim else v) == "")


def check_completeness(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                       group_by: list[str] = ()) -> DataFrame:
    """Groups whose non-NULL share is out of bounds, or that have no value at all."""
    g = df.groupBy(*group_by).agg((F.count(column) / F.count(F.lit(1))).alias("share"),
                                  F.count(F.lit(1)).alias("rows"), F.count(column).alias("_n"))
    return g.where((F.col("share") < at_least) | (F.col("share") > at_most) | (F.col("_n") == 0)).drop("_n")


def check_not_constant(df: DataFrame, column: str, group_by: list[str] = ()) -> DataFrame:
    """Groups whose non-NULL values are all one value."""
    g = df.groupBy(*group_by).agg(F.count_distinct(column).alias("_d"), F.max(column).alias(column),
                                  F.count(F.lit(1)).alias("runs"))
    return g.where(F.col("_d") == 1).drop("_d")


def check_row_counts(a: DataFrame, b: DataFrame, group_a: Column, group_b: Column, mode: str = "equal",
                     group_name: str = "group") -> DataFrame:
    """Groups whose row counts should be equal (or a fewer than b) and are not;
    a group missing on one side counts 0 there."""
    ca = a.groupBy(group_a.alias(group_name)).agg(F.count(F.lit(1)).alias("rows_a"))
    cb = b.groupBy(group_b.alias(group_name)).agg(F.count(F.lit(1)).alias("rows_b"))
    j = ca.join(cb, ca[group_name].eqNullSafe(cb[group_name]), "full_outer").select(
        F.coalesce(ca[group_name], cb[group_name]).alias(group_name),
        F.coalesce("rows_a", F.lit(0)).alias("rows_a"), F.coalesce("rows_b", F.lit(0)).alias("rows_b"))
    bad = (F.col("rows_a") != F.col("rows_b")) if mode == "equal" else (F.col("rows_a") >= F.col("rows_b"))
    return j.where(bad)


def check_cardinality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """Values whose frequency differs between two columns (0 where absent)."""
    ca = a.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias("count_b"))
    j = ca.join(cb, ca[column].eqNullSafe(cb[column]), "full_outer").select(
        F.coalesce(ca[column], cb[column]).alias(column),
        F.coalesce("count_a", F.lit(0)).alias("count_a"), F.coalesce("count_b", F.lit(0)).alias("count_b"))
    return j.where(F.col("count_a") != F.col("count_b"))


def check_table_equality(a: DataFrame, b: DataFrame, compare: list[str], precision: int | None = None,
                         side_col: str = "side") -> DataFrame:
    """Rows in exactly one of the two tables (set semantics, NULL equal to
    NULL), tagged 'a_only' or 'b_only'."""
    def prep(df):
        cols = [F.round(F.col(c), precision).alias(c) if precision is not None
                and dict(df.dtypes)[c] in ("double", "float") else F.col(c) for c in compare]
        return df.select(*cols).distinct()
    pa, pb = prep(a), prep(b)
    return pa.subtract(pb).withColumn(side_col, F.lit("a_only")).unionByName(
        pb.subtract(pa).withColumn(side_col, F.lit("b_only")))


def check_sequence(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                   group_by: list[str] = (), previous_col: str = "previous") -> DataFrame:
    """Values, per group in ascending order, that are not the previous value
    plus the step (the first value of each group is not checked)."""
    w = Window.partitionBy(*group_by).orderBy(column)
    prev = F.lag(column).over(w)
    out = df.select(*group_by, column).withColumn(previous_col, prev)
    return out.where(F.col(previous_col).isNotNull() & (F.col(column) != (
        F.date_add(F.col(previous_col), interval) if datepart == "day" else F.col(previous_col) + interval)))


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: list[str],
                           gaps: str = "allowed", zero_length: bool = False,
                           partitions: int | None = None) -> DataFrame:
    """Rows whose range is NULL-bounded, inverted, empty (when not allowed),
    overlaps the next range, or breaks the gap rule; ``reason`` names the
    first failure. The next range within a key is found on a range-partitioned
    sort, so one key with many ranges does not land in one task."""
    from reachline.operators.ordered import with_neighbors
    nb = with_neighbors(df, list(partition_by), [lower, upper], [lower], partitions)
    nxt = F.col(f"_next_{lower}")
    lo, hi = F.col(lower), F.col(upper)
    reason = F.when(lo.isNull() | hi.isNull(), "null").when(lo > hi, "inverted")
    if not zero_length:
        reason = reason.when(lo == hi, "zero_length")
    reason = reason.when(nxt.isNotNull() & (hi > nxt), "overlap")
    if gaps == "not_allowed":
        reason = reason.when(nxt.isNotNull() & (hi != nxt), "gap")
    elif gaps == "required":
        reason = reason.when(nxt.isNotNull() & (hi >= nxt), "no_gap")
    out = nb.withColumn("reason", reason)
    return out.where(F.col("reason").isNotNull()).select(*df.columns, "reason")


def check_recency(df: DataFrame, column: str, as_of, interval_days: int, group_by: list[str] = (),
                  newest_col: str = "newest") -> DataFrame:
    """Groups whose newest value is older than as_of minus the interval."""
    g = df.groupBy(*group_by).agg(F.max(column).alias(newest_col))
    return g.where(F.col(newest_col) < ts(as_of) - F.expr(f"INTERVAL {interval_days} DAYS"))
