"""Commerce snapshot jobs: campaign KPIs, order reports, generic reshaping
applied to the commerce tables, and warehouse copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reachline.functions import utc_date
from reachline.operators.common import ts
from reachline.operators import metrics as M
from reachline.operators import reshape as R
from reachline.operators.journeys import journey_performance as messages_to_orders
from reachline.plans.gold import gold
from reachline.session import new_work_dir
from reachline.sources.files import scan_snapshot
from reachline.sources.tables import tables
from reachline.sources.warehouse import load_tables, snapshot_tables

CAMPAIGN_START = "2025-05-01 00:00:00"
CAMPAIGN_END = "2025-05-08 00:00:00"


def qualifying_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that count toward the campaign window's KPIs."""
    o = M.qualifying_orders(tables(spark, root)("shop_orders"), CAMPAIGN_START, CAMPAIGN_END)
    return o.select("order_id", "customer_id", "processed_at", "total_price_usd")


def journey_performance(spark: SparkSession, root: str) -> DataFrame:
    """Reception of journey messages per template, and the orders of the 14 days after them."""
    t = tables(spark, root)
    return messages_to_orders(t("message_deliveries"), M.qualifying_orders(t("shop_orders")))


def campaign_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Campaign KPIs for the window, written with the window they cover."""
    t = tables(spark, root)
    orders = scan_snapshot(spark, t.path("shop_orders"), ts_cols=["created_at", "processed_at", "cancelled_at"],
                           bool_cols=["test"])
    lines = scan_snapshot(spark, t.path("order_lines"))
    kpis = M.campaign_kpis(orders, lines, CAMPAIGN_START, CAMPAIGN_END)
    work = new_work_dir(spark, "campaign_kpis")
    kpis.withColumn("window_start", F.to_timestamp(F.lit(CAMPAIGN_START))) \
        .withColumn("window_end", F.to_timestamp(F.lit(CAMPAIGN_END))).write.parquet(work)
    return spark.read.parquet(work).drop("window_start", "window_end")


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Campaign sources of web events, most frequent first."""
    out = R.value_frequencies(tables(spark, root)("web_events"), "source")
    return out.select("value", "rows", F.col("position").cast("int"))


def pivot_table(spark: SparkSession, root: str) -> DataFrame:
    """Paid, pending and refunded order counts per order source."""
    out = R.pivot_table(tables(spark, root)("shop_orders"), ["source_name_adj"], "financial_status",
                        ["paid", "pending", "refunded"])
    return out.select("source_name_adj", *[F.col(c).cast("bigint") for c in ("paid", "pending", "refunded")])


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders in ten 50-dollar bands of order value, with under- and overflow bands."""
    return R.value_histogram(tables(spark, root)("shop_orders"), "total_price_usd", 0, 500, 10)


def derived_measures(spark: SparkSession, root: str) -> DataFrame:
    """Gross, net and discount rate of order lines per channel."""
    lines = tables(spark, root)("order_lines")
    disc = F.coalesce("total_discounts_usd", F.lit(0))
    net = R.safe_add(F.col("gross_sales_usd"), -F.coalesce("total_discounts_usd", F.lit(0)),
                     -F.coalesce("duties_usd", F.lit(0)))
    out = R.derived_measures(lines, ["digital_vs_retail"],
                             sums={"gross": F.col("gross_sales_usd"), "net": net},
                             ratios={"discount_rate": (disc, F.col("gross_sales_usd"))})
    return out.select("digital_vs_retail", F.col("gross").cast("decimal(18,2)"), F.col("net").cast("decimal(18,2)"),
                      "discount_rate")


def calendar_spine(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day for June 2025, days without orders included."""
    start, end = "2025-06-01", "2025-07-01"
    spine = R.calendar_spine(spark, start, end)
    o = tables(spark, root)("shop_orders").where((F.col("processed_at") >= ts(start)) & (F.col("processed_at") < ts(end)))
    daily = o.groupBy(utc_date("processed_at").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    return R.fill_calendar(spine, daily, "day", {"orders": 0}).select("day", F.col("orders").cast("bigint"))


def order_timeline(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Lines folded into one 'order_placed' event per order; each customer's
    newest ``limit`` orders, numbered (a per-task top-k before the shuffle)."""
    olf = gold(spark, root).olf().where(F.col("customer_id").isNotNull() & F.col("order_processed_date").isNotNull())
    orders = olf.groupBy("customer_id", "order_id").agg(
        F.max("order_processed_date").alias("order_date"), F.sum("line_revenue").alias("revenue"),
        F.sum(F.coalesce("qty", F.lit(0))).alias("units"), F.max("channel").alias("channel"))
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    return orders.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit).select(
        "customer_id", F.col("position").cast("int"), "order_id", F.lit("order_placed").alias("event_type"),
        "order_date", F.col("revenue").cast("decimal(18,2)"), F.col("units").cast("bigint"), "channel")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customer records without contact columns, prefixed, empty text as NULL."""
    return R.project_columns(tables(spark, root)("customer_records"), exclude=["email", "phone", "address"],
                             prefix="src_", blank_to_null=True)


def union_tables(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows and consent changes in one table, tagged by source."""
    t = tables(spark, root)
    return R.union_tables({"customer_attributes": t("customer_attributes"), "consent_changes": t("consent_changes")},
                          include=["customer_id", "attribute_name", "attribute_value", "channel", "status",
                                   "updated_at", "changed_at"])


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A hash key of customer, channel and device per consent change."""
    cc = tables(spark, root)("consent_changes")
    return R.assign_surrogate_keys(cc, ["customer_id", "channel", "device_id"]).select("change_id", "surrogate_key")


WAREHOUSE_TABLES = ["shop_orders", "order_lines", "consent_changes"]
SNAPSHOT_TABLES = ["customer_records", "shop_orders", "order_lines", "consent_changes"]


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the warehouse copies of the commerce and consent tables and count their rows."""
    t = tables(spark, root)
    return load_tables({n: t(n) for n in WAREHOUSE_TABLES}, new_work_dir(spark, "warehouse"))


def warehouse_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed copies of four source tables with rows copied per table."""
    t = tables(spark, root)
    return snapshot_tables({n: (lambda n=n: t(n)) for n in SNAPSHOT_TABLES}, new_work_dir(spark, "snapshot"),
                           max_rows=0, resume=False)
