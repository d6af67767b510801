"""How messages of customer journeys were received, and the orders that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DELIVERED = ("delivered", "opened", "clicked")


def credited_orders(messages: DataFrame, orders: DataFrame, days: int = 14) -> DataFrame:
    """Each order with the latest message (``message_id`` and the columns beside it)
    sent to its customer in the ``days`` before it; orders without one are left out.

    Time is cut into slots of that length. A message counts in its own slot and the
    next one, so an order only has to look back within its slot: a customer with very
    many messages and orders is spread over as many tasks as there are slots."""
    slot = lambda c: F.floor(F.unix_timestamp(c) / (days * 86400))
    sent = messages.where("user_id is not null").select(
        F.col("user_id").alias("customer_id"), F.explode(F.array(slot("sent_at"), slot("sent_at") + 1)).alias("slot"),
        F.col("sent_at").alias("at"), F.lit(0).alias("is_order"), "message_id", F.struct(*messages.columns).alias("message"),
        F.lit(None).cast("double").alias("revenue"))
    bought = orders.where("customer_id is not null and processed_at is not null").select(
        "customer_id", slot("processed_at").alias("slot"), F.col("processed_at").alias("at"), F.lit(1).alias("is_order"),
        F.lit(None).cast("bigint").alias("message_id"), F.lit(None).cast(sent.schema["message"].dataType).alias("message"),
        F.coalesce(F.col("total_price_usd").cast("double"), F.lit(0.0)).alias("revenue"))
    so_far = Window.partitionBy("customer_id", "slot").orderBy("at", "is_order", "message_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (sent.unionByName(bought).withColumn("last", F.last("message", ignorenulls=True).over(so_far))
            .where((F.col("is_order") == 1) & (F.col("last.sent_at") >= F.col("at") - F.expr(f"INTERVAL {days} DAYS")))
            .select("last.*", "revenue"))


def journey_performance(deliveries: DataFrame, orders: DataFrame, days: int = 14) -> DataFrame:
    """Per journey and template: messages by what became of them, open and click
    rates, and the orders credited to them with their revenue. Repeated rows of a
    message count once; broadcasts are left out."""
    messages = deliveries.where("journey_id is not null").dropDuplicates(["message_id"]).select(
        "message_id", "journey_id", "template_id", "user_id", "sent_at", F.lower("status").alias("status"))
    having = lambda *s: F.count(F.when(F.col("status").isin(*s), True))
    received = messages.groupBy("journey_id", "template_id").agg(
        F.count("*").alias("messages"), F.count_distinct("user_id").alias("users"),
        having(*DELIVERED).alias("delivered"), having("opened", "clicked").alias("opened"),
        having("clicked").alias("clicked"), having("bounced", "failed").alias("failed"))
    followed = credited_orders(messages.where(F.col("status").isin(*DELIVERED)), orders, days).groupBy(
        "journey_id", "template_id").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    return received.join(followed, ["journey_id", "template_id"], "left").select(
        *received.columns, F.try_divide("opened", "delivered").alias("open_rate"),
        F.try_divide("clicked", "delivered").alias("click_rate"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
