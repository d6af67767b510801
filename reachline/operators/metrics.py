"""Customer and commerce metrics: stored rollups, reachability, grouped
measures, campaign KPIs and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reachline.operators.common import day, ts

MONEY = "decimal(18,2)"

ROLLUP_DIMENSIONS = ["loyalty_tier", "preferred_channel", "omni_geo_segment",
                     "email_subscribed", "sms_subscribed", "push_enabled"]


def _email_reachable() -> Column:
    return F.col("email_subscribed") & ~F.col("email_hard_bounce")


def marketing_rollup(wide: DataFrame, dimensions: list[str] = ROLLUP_DIMENSIONS) -> DataFrame:
    """Additive customer measures stored by marketing dimensions.

    Only sums and counts are stored, so any coarser slice is a re-aggregation
    of this small table (see ``rollup_slice``) and equals the direct query."""
    return wide.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(_email_reachable(), True)).alias("email_reachable"),
        F.sum("orders_last_52_weeks").cast("bigint").alias("orders_last_52_weeks"),
        F.sum("revenue_last_52_weeks").cast(MONEY).alias("revenue_last_52_weeks"),
        F.sum("total_orders_l3y").cast("bigint").alias("total_orders_l3y"),
        F.sum("total_revenue_l3y").cast(MONEY).alias("total_revenue_l3y"),
    )


ROLLUP_MEASURES = ["customers", "email_reachable", "orders_last_52_weeks", "revenue_last_52_weeks",
                   "total_orders_l3y", "total_revenue_l3y"]


def rollup_slice(stored: DataFrame, dimensions: list[str], where: Column | None = None,
                 measures: list[str] = ROLLUP_MEASURES) -> DataFrame:
    """Answer a coarser slice from the stored rollup by summing its measures."""
    src = stored if where is None else stored.where(where)
    out = src.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in measures])
    return out.select(*dimensions, *[F.col(m).cast(stored.schema[m].dataType).alias(m) for m in measures])


def channel_reachability(wide: DataFrame, dimensions: list[str] = ("omni_geo_segment",)) -> DataFrame:
    """Customers reachable per channel, and loyalty members; a NULL flag is not counted."""
    return wide.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(_email_reachable(), True)).alias("email_reachable"),
        F.count(F.when(F.col("sms_subscribed"), True)).alias("sms_reachable"),
        F.count(F.when(F.col("push_enabled"), True)).alias("push_reachable"),
        F.count("loyalty_tier").alias("loyalty_members"),
    )


MEASURE_KINDS = ("count", "count_distinct", "sum", "avg")


def measure(kind: str, column: str | None = None) -> Column:
    """One named measure kind as an aggregate Column."""
    if kind == "count":
        return F.count(F.lit(1)) if column is None else F.count(column)
    if kind == "count_distinct":
        return F.count_distinct(column)
    if kind == "sum":
        return F.sum(column)
    if kind == "avg":
        return F.avg(column)
    raise ValueError(f"unknown measure kind {kind!r}")


def metric_query(view: DataFrame, measures: dict[str, Column], dimensions: list,
                 where: Column | None = None, having: Column | None = None,
                 order: list[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Group by dimensions and compute named measures. Dimension filters apply
    before grouping (and reach the scan); measure filters after it."""
    src = view if where is None else view.where(where)
    out = src.groupBy(*dimensions).agg(*[m.alias(n) for n, m in measures.items()])
    if having is not None:
        out = out.where(having)
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out


def customer_order_metrics(olf: DataFrame, by: str = "channel") -> DataFrame:
    """Customer counts and customer-level value beside line measures per group.

    Lines are first folded to (group, customer) so that the customer-level
    mean counts each customer once; each customer's all-channel total is
    joined in from a per-customer aggregate."""
    known = olf.where(F.col("customer_id").isNotNull())
    totals = known.groupBy("customer_id").agg(F.sum("line_revenue").alias("customer_total"))
    per_customer = (known.select(by, "customer_id").distinct()
                    .join(totals, "customer_id")
                    .groupBy(by).agg(F.count(F.lit(1)).alias("customers"),
                                     F.avg(F.col("customer_total").cast("double")).alias("avg_customer_revenue")))
    per_line = known.groupBy(by).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_revenue").cast(MONEY).alias("line_revenue"),
        F.sum(F.coalesce("qty", F.lit(0))).cast("bigint").alias("units"))
    return (per_line.join(per_customer, per_line[by].eqNullSafe(per_customer[by]))
            .select(per_line[by], "customers", "orders", "line_revenue", "units", "avg_customer_revenue"))


def revenue_breakdown(wide: DataFrame, by: str = "omni_geo_segment") -> DataFrame:
    """Customers, dormant customers (no order in 52 weeks), revenue, orders and
    average order value per group."""
    out = wide.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders_last_52_weeks") == 0, True)).alias("dormant"),
        F.sum("total_revenue_l3y").cast(MONEY).alias("revenue_l3y"),
        F.sum("total_orders_l3y").cast("bigint").alias("orders_l3y"))
    return out.withColumn("aov", F.try_divide(F.col("revenue_l3y").cast("double"), F.col("orders_l3y")))


def monthly_trends(olf: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Revenue and newly acquired customers per month for the months before as_of.

    Months come from a generated spine so empty months appear as 0."""
    spark = olf.sparkSession
    dated = olf.where(F.col("order_processed_date").isNotNull())
    end = F.trunc(day(as_of), "month")
    spine = spark.range(1, months + 1).select(F.add_months(end, -F.col("id").cast("int")).alias("month"))
    month = F.trunc("order_processed_date", "month")
    revenue = dated.groupBy(month.alias("month")).agg(F.sum("line_revenue").alias("revenue"))
    firsts = (dated.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("order_processed_date").alias("first"))
              .groupBy(F.trunc("first", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_customers")))
    return (spine.join(revenue, "month", "left").join(firsts, "month", "left")
            .select("month",
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                    F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers")))


# ---------------------------------------------------------------------------
# Campaign KPIs over commerce snapshots
# ---------------------------------------------------------------------------

PAID_STATUSES = ("paid", "partially_paid", "partially_refunded", "authorized")


def qualifying_orders(orders: DataFrame, start=None, end=None, paid_statuses=PAID_STATUSES) -> DataFrame:
    """Orders processed in [start, end) (at any time, where a bound is not given),
    not cancelled, not a test (NULL is false) and with a paid status. Test and
    status checks apply only when the snapshot has those columns."""
    p = F.col("processed_at")
    cond = p.isNotNull() & F.col("cancelled_at").isNull()
    if start is not None:
        cond = cond & (p >= ts(start))
    if end is not None:
        cond = cond & (p < ts(end))
    if "test" in orders.columns:
        cond = cond & ~F.coalesce(F.col("test"), F.lit(False))
    if "financial_status" in orders.columns:
        cond = cond & F.col("financial_status").isin(*paid_statuses)
    return orders.where(cond)


def campaign_new_customers(orders: DataFrame, start, end) -> DataFrame:
    """Customer groups (NULL is one group) whose first uncancelled, non-test
    order of any status falls in [start, end)."""
    valid = orders.where(F.col("cancelled_at").isNull())
    if "test" in orders.columns:
        valid = valid.where(~F.coalesce(F.col("test"), F.lit(False)))
    firsts = valid.groupBy("customer_id").agg(F.min("processed_at").alias("first"))
    return firsts.where((F.col("first") >= ts(start)) & (F.col("first") < ts(end)))


def campaign_units(orders: DataFrame, lines: DataFrame, start, end, paid_statuses=PAID_STATUSES) -> DataFrame:
    """Line count and units sold on qualifying orders (one row)."""
    qids = qualifying_orders(orders, start, end, paid_statuses).select("order_id")
    return lines.join(qids, "order_id", "left_semi").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def campaign_transactions(orders: DataFrame, start, end, paid_statuses=PAID_STATUSES,
                          transactions: DataFrame | None = None) -> DataFrame:
    """Successful, non-test sale or capture transactions of qualifying orders
    (one row). Transactions come nested in the orders or as their own table
    keyed by order_id; their own time is not checked."""
    q = qualifying_orders(orders, start, end, paid_statuses)
    if transactions is None:
        tx = q.select(F.explode("transactions").alias("t")).select("t.*")
    else:
        tx = transactions.join(q.select("order_id"), "order_id", "left_semi")
    ok = F.col("kind").isin("sale", "capture") & (F.col("status") == "success")
    if "test" in tx.columns:
        ok = ok & ~F.coalesce(F.col("test"), F.lit(False))
    return tx.where(ok).agg(F.count(F.lit(1)).alias("transactions"))


def campaign_kpis(orders: DataFrame, lines: DataFrame, start, end,
                  paid_statuses=PAID_STATUSES) -> DataFrame:
    """One row of campaign KPIs for the window [start, end).

    Buyers count NULL customers as one buyer; new customers are those whose
    first uncancelled non-test order of any status falls in the window. Lines
    and transactions are semi-joined to the qualifying orders."""
    q = qualifying_orders(orders, start, end, paid_statuses)
    amount = F.col("total_price_usd")
    head = q.agg(
        (F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull()).cast("int"))
        .alias("purchasing_customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(amount).alias("gmv"))
    head = head.select(F.coalesce("purchasing_customers", F.lit(0)).cast("bigint").alias("purchasing_customers"),
                       "orders", "gmv", F.try_divide(F.col("gmv"), F.col("orders")).alias("aov"))
    new = campaign_new_customers(orders, start, end).agg(F.count(F.lit(1)).alias("new_customers"))
    line_kpis = campaign_units(orders, lines, start, end, paid_statuses)
    tx = campaign_transactions(orders, start, end, paid_statuses)
    return head.crossJoin(new).crossJoin(line_kpis).crossJoin(tx).select(
        "purchasing_customers", "orders", "gmv", "aov", "new_customers",
        F.col("lines").cast("bigint"), F.col("units").cast("bigint"), F.col("transactions").cast("bigint"))
