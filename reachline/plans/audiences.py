"""Audience and metric queries over the customer wide table.

Each query asks the gold layer only for the columns it needs, so the wide
table is assembled from just the satellites that feed those columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reachline.operators import audiences as A
from reachline.operators import metrics as M
from reachline.plans.gold import AS_OF, gold
from reachline.sources.files import stored


def _wide(spark: SparkSession, root: str, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """The wide table's columns: from a stored gold table when given, else
    assembled from the raw tables with only the satellites those columns need."""
    if stored is not None:
        return stored.select(*columns)
    return gold(spark, root).wide(columns)


def audience_top_n(spark: SparkSession, root: str, min_revenue: float = 1000, limit: int = 5000, wide: DataFrame | None = None) -> DataFrame:
    """The flagship VIP extraction: top email subscribers by 52-week revenue."""
    wide = _wide(spark, root, wide, ["customer_id", "email", "email_subscribed", "revenue_last_52_weeks"])
    pred = A.definition_predicate([
        {"member": "email_subscribed", "operator": "equals", "values": [True]},
        {"member": "revenue_last_52_weeks", "operator": "gte", "values": [min_revenue]},
    ], df=wide)
    order = [F.col("revenue_last_52_weeks").desc(), F.col("customer_id").asc()]
    return A.audience_top_n(wide, pred, order, limit, ["customer_id", "email", "revenue_last_52_weeks"])


def audience_preview(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Exact size of the 'email subscribers at home' audience with its five smallest customer ids."""
    wide = _wide(spark, root, wide, ["customer_id", "email_subscribed", "omni_geo_segment"])
    pred = A.definition_predicate([
        {"member": "email_subscribed", "operator": "equals", "values": [True]},
        {"member": "omni_geo_segment", "operator": "equals", "values": ["Domestic"]},
    ], df=wide)
    return A.audience_preview(wide, pred, "customer_id", sample_size=5)


def audience_extract(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Members of the subscribed, 1,000-plus revenue audience with loyalty tier and revenue, ready to publish."""
    wide = _wide(spark, root, wide, ["customer_id", "email", "loyalty_tier", "email_subscribed",
                                   "revenue_last_52_weeks"])
    pred = A.definition_predicate([
        {"member": "email_subscribed", "operator": "equals", "values": [True]},
        {"member": "revenue_last_52_weeks", "operator": "gte", "values": [1000]},
    ], df=wide)
    return A.audience_extract(wide, pred, ["loyalty_tier", "revenue_last_52_weeks"], key="customer_id",
                              contacts=["email"])


def audience_funnel(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Audience size after each added condition: subscribed, revenue, domestic, loyalty tier."""
    wide = _wide(spark, root, wide, ["customer_id", "email_subscribed", "revenue_last_52_weeks",
                                   "omni_geo_segment", "loyalty_tier"])
    preds = [
        A.view_filter("email_subscribed", "equals", [True], wide),
        A.view_filter("revenue_last_52_weeks", "gte", [100], wide),
        A.view_filter("omni_geo_segment", "equals", ["Domestic"], wide),
        A.view_filter("loyalty_tier", "set"),
    ]
    return A.audience_funnel(wide, preds, ["AND", "AND", "AND"])


def audience_waterfall(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Every customer in the first matching stage: vip, lapsed, email, else other."""
    wide = _wide(spark, root, wide, ["customer_id", "revenue_last_52_weeks", "last_order_date",
                                   "email_subscribed"])
    stages = [
        ("vip", A.view_filter("revenue_last_52_weeks", "gte", [2000], wide)),
        ("lapsed", A.view_filter("last_order_date", "beforeDate", ["2025-01-01"])),
        ("email", A.view_filter("email_subscribed", "equals", [True], wide)),
    ]
    return A.audience_waterfall(wide, stages, remainder="other")


def audience_mixed_logic(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Customers matching 'sms OR email AND revenue', folded left to right."""
    wide = _wide(spark, root, wide, ["customer_id", "sms_subscribed", "email_subscribed",
                                   "revenue_last_52_weeks"])
    pred = A.definition_predicate([
        {"member": "sms_subscribed", "operator": "equals", "values": [True]},
        {"member": "email_subscribed", "operator": "equals", "values": [True]},
        {"member": "revenue_last_52_weeks", "operator": "gte", "values": [300]},
    ], connectors=["OR", "AND"], df=wide)
    return wide.where(A.strictly_true(pred)).select("customer_id")


def view_filter_values(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Customers whose loyalty tier is neither bronze nor silver, NULL tiers kept."""
    wide = _wide(spark, root, wide, ["customer_id", "loyalty_tier"])
    return wide.where(A.view_filter("loyalty_tier", "notEquals", ["bronze", "silver"], wide))


def view_filter_text(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Customers whose email ends with one of two domains, ignoring case."""
    wide = _wide(spark, root, wide, ["customer_id", "email"])
    return wide.where(A.view_filter("email", "endsWith", ["@EXAMPLE.COM", "@mail.test"], wide))


def view_filter_time(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Customers whose last order falls in the first half of 2024, both end days included."""
    wide = _wide(spark, root, wide, ["customer_id", "last_order_date"])
    return wide.where(A.view_filter("last_order_date", "inDateRange", ["2024-01-01", "2024-06-30"]))


def marketing_rollup(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Additive customer measures by the six marketing dimensions, written as a table
    that coarser slices are answered from."""
    wide = _wide(spark, root, wide, A_WIDE_ROLLUP)
    return stored(M.marketing_rollup(wide), "marketing_rollup")


A_WIDE_ROLLUP = ["customer_id", "loyalty_tier", "preferred_channel", "omni_geo_segment", "email_subscribed",
                 "email_hard_bounce", "sms_subscribed", "push_enabled", "orders_last_52_weeks",
                 "revenue_last_52_weeks", "total_orders_l3y", "total_revenue_l3y"]


def channel_reachability(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Customers reachable by email, SMS and push, and loyalty members, per geo segment."""
    wide = _wide(spark, root, wide, ["customer_id", "omni_geo_segment", "email_subscribed", "email_hard_bounce",
                                   "sms_subscribed", "push_enabled", "loyalty_tier"])
    return M.channel_reachability(wide)


def revenue_breakdown(spark: SparkSession, root: str, wide: DataFrame | None = None) -> DataFrame:
    """Customers, dormant customers, three-year revenue, orders and order value per geo segment."""
    wide = _wide(spark, root, wide, ["customer_id", "omni_geo_segment", "orders_last_52_weeks",
                                   "total_revenue_l3y", "total_orders_l3y"])
    return M.revenue_breakdown(wide)


def metric_query(spark: SparkSession, root: str, olf: DataFrame | None = None) -> DataFrame:
    """Lines, customers, revenue and mean line revenue per channel and month, revenue above 1,000."""
    olf = olf if olf is not None else gold(spark, root).olf()
    olf = olf.where(F.col("order_processed_date").isNotNull())
    month = F.trunc("order_processed_date", "month").alias("month")
    measures = {
        "lines": M.measure("count"),
        "customers": M.measure("count_distinct", "customer_id"),
        "revenue": M.measure("sum", "line_revenue"),
        "avg_line_revenue": F.avg(F.col("line_revenue").cast("double")),
    }
    out = M.metric_query(olf, measures, ["channel", month],
                         where=F.col("channel").isNull() | (F.col("channel") != "other"),
                         having=F.col("revenue") > 1000)
    return out.select("channel", "month", "lines", "customers",
                      F.col("revenue").cast("decimal(18,2)").alias("revenue"), "avg_line_revenue")


def customer_order_metrics(spark: SparkSession, root: str, olf: DataFrame | None = None) -> DataFrame:
    """Customer counts and customer-level value beside line measures per channel."""
    olf = olf if olf is not None else gold(spark, root).olf()
    return M.customer_order_metrics(olf)


def monthly_trends(spark: SparkSession, root: str, olf: DataFrame | None = None) -> DataFrame:
    """Revenue and new customers for each of the twelve months before the as-of date."""
    olf = olf if olf is not None else gold(spark, root).olf()
    return M.monthly_trends(olf, AS_OF, months=12)
