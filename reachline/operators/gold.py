"""Customer gold layer: order lines, recency/frequency/monetary, contact
preferences, geography, promotions and the wide table audiences run on.

Every satellite is aggregated to one row per ``customer_id`` so the wide table
is a chain of left joins on a single key whose inputs are already hash
partitioned on it; aggregations first combine map-side, which keeps a hot
customer from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reachline.functions import (
    blank_to_null, email_norm, local_date, strip, utc_date, whole_positive_int,
)
from reachline.operators.common import broadcast_if_small, day, latest, ts

BUYER_CHANNELS = ("digital", "retail")
PACIFIC = "America/Los_Angeles"
MONEY = "decimal(18,2)"

# Promotion calendar: (flag column, first day, last day), inclusive Pacific dates.
PROMO_CALENDAR = [
    ("anniversary_2023", "2023-05-01", "2023-05-07"),
    ("anniversary_2024", "2024-05-01", "2024-05-07"),
    ("anniversary_2025", "2025-05-01", "2025-05-07"),
    ("holiday_2022", "2022-11-25", "2022-12-31"),
    ("holiday_2023", "2023-11-24", "2023-12-31"),
    ("holiday_2024", "2024-11-29", "2024-12-31"),
]

ORDER_LINE_FACT_COLUMNS = [
    "line_id", "order_id", "customer_id", "order_processed_date", "order_processed_date_pst",
    "product_variant_key", "qty", "line_revenue", "discount_amount", "channel",
]


def order_line_fact(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """One revenue row per line of an uncancelled order.

    Lines of missing orders drop out in the inner join; copies of a line share
    its order, so de-duplicating on (order_id, line_id) right after the join
    reuses the join's partitioning on order_id instead of shuffling again.
    Besides the published columns it carries ``processed_at``,
    ``destination_country_code`` and ``store_id`` for the marts built on it.
    """
    orders = shop_orders.where(F.col("cancelled_at").isNull()).select(
        "order_id", "customer_id", "processed_at", "destination_country_code", "store_id")
    lines = order_lines.select(
        "line_id", "order_id", "product_id", "variant_id", "quantity",
        "gross_sales_usd", "total_discounts_usd", "duties_usd", "digital_vs_retail")
    joined = lines.join(orders, "order_id").dropDuplicates(["order_id", "line_id"])
    disc = F.coalesce(F.col("total_discounts_usd"), F.lit(0))
    duties = F.coalesce(F.col("duties_usd"), F.lit(0))
    return joined.select(
        "line_id", "order_id", "customer_id",
        utc_date("processed_at").alias("order_processed_date"),
        local_date("processed_at", PACIFIC).alias("order_processed_date_pst"),
        F.concat_ws(":", "product_id", "variant_id").alias("product_variant_key"),
        F.col("quantity").alias("qty"),
        (F.col("gross_sales_usd") - disc - duties).cast(MONEY).alias("line_revenue"),
        disc.cast(MONEY).alias("discount_amount"),
        F.lower(strip("digital_vs_retail")).alias("channel"),
        "processed_at", "destination_country_code", "store_id",
    )


def buyer_lines(olf: DataFrame) -> DataFrame:
    """Lines that count toward customer measures: known customer, processed, digital or retail."""
    return olf.where(F.col("customer_id").isNotNull() & F.col("processed_at").isNotNull()
                     & F.col("channel").isin(*BUYER_CHANNELS))


def customer_orders(olf: DataFrame) -> DataFrame:
    """Buyer lines folded to one row per (customer, order); the first aggregation
    combines lines map-side so a heavy customer is spread over its orders."""
    return (buyer_lines(olf)
            .groupBy("customer_id", "order_id")
            .agg(F.min("processed_at").alias("processed_at"),
                 F.sum("line_revenue").alias("revenue"),
                 F.sum(F.coalesce("qty", F.lit(0))).alias("units")))


def rfm_fact(olf: DataFrame, as_of, short_days: int = 364, long_days: int = 1095) -> DataFrame:
    """Recency, frequency and monetary measures per buyer as of a time.

    Windows are ``(as_of - n days, as_of]`` on the order's processed time."""
    asof = ts(as_of)
    orders = customer_orders(olf)
    p = F.col("processed_at")
    in_short = (p > asof - F.expr(f"INTERVAL {short_days} DAYS")) & (p <= asof)
    in_long = (p > asof - F.expr(f"INTERVAL {long_days} DAYS")) & (p <= asof)
    zero_money = F.lit(0).cast(MONEY)
    agg = orders.groupBy("customer_id").agg(
        F.min(utc_date(p)).alias("first_order_date"),
        F.max(utc_date(p)).alias("last_order_date"),
        F.count(F.when(in_short, True)).alias("orders_last_52_weeks"),
        F.coalesce(F.sum(F.when(in_short, F.col("revenue"))), zero_money).cast(MONEY).alias("revenue_last_52_weeks"),
        F.count(F.when(in_long, True)).alias("total_orders_l3y"),
        F.coalesce(F.sum(F.when(in_long, F.col("revenue"))), zero_money).cast(MONEY).alias("total_revenue_l3y"),
        F.coalesce(F.sum(F.when(in_long, F.col("units"))), F.lit(0)).cast("bigint").alias("total_units_l3y"),
    )
    asof_day = F.to_date(asof)
    return agg.select(
        "customer_id", "first_order_date", "last_order_date",
        F.datediff(asof_day, "first_order_date").alias("days_since_first_order"),
        F.datediff(asof_day, "last_order_date").alias("days_since_last_order"),
        "orders_last_52_weeks", "revenue_last_52_weeks", "total_orders_l3y", "total_revenue_l3y",
        "total_units_l3y",
        F.when(F.col("total_units_l3y") == 0, F.lit(0.0))
         .otherwise(F.col("total_revenue_l3y").cast("double") / F.col("total_units_l3y"))
         .alias("revenue_per_unit_l3y"),
    )


def contact_preferences(consent_changes: DataFrame) -> DataFrame:
    """Current email, SMS and push state per customer from the consent log.

    Two aggregations: the latest status per (customer, channel, push device),
    then one row per customer. Latest is by changed_at, then change_id. Push
    is enabled when some identified device's latest status is 'opt_in'."""
    ch = F.lower(strip("channel"))
    st = F.lower(strip("status"))
    staged = consent_changes.select(
        "customer_id", ch.alias("ch"), st.alias("st"),
        F.when(ch == "push", F.col("device_id")).alias("dev"),
        "changed_at", "change_id")
    per_device = staged.groupBy("customer_id", "ch", "dev").agg(
        latest(F.col("st"), F.col("changed_at"), F.col("change_id")).alias("latest_status"),
        F.max("changed_at").alias("last_changed_at"),
        F.max(F.col("st") == "hardbounce").alias("hard"),
        F.max(F.col("st") == "softbounce").alias("soft"),
    )
    is_email = F.col("ch") == "email"
    is_sms = F.col("ch") == "sms"
    is_push = F.col("ch") == "push"
    cust = per_device.groupBy("customer_id").agg(
        F.max(F.when(is_email, F.col("latest_status"))).alias("email_status"),
        F.coalesce(F.max(F.when(is_email, F.col("hard"))), F.lit(False)).alias("_hard"),
        F.coalesce(F.max(F.when(is_email, F.col("soft"))), F.lit(False)).alias("_soft"),
        F.max(F.when(is_sms, F.col("latest_status"))).alias("sms_status"),
        F.count(F.when(is_push & F.col("dev").isNotNull(), True)).cast("int").alias("push_devices_count"),
        F.coalesce(F.max(is_push & F.col("dev").isNotNull() & (F.col("latest_status") == "opt_in")),
                   F.lit(False)).alias("push_enabled"),
        F.max(F.when(is_email, F.col("last_changed_at"))).alias("email_last_changed_at"),
        F.max(F.when(is_sms, F.col("last_changed_at"))).alias("sms_last_changed_at"),
    )
    email_sub = F.coalesce(F.col("email_status") == "opted_in", F.lit(False))
    hard = F.col("_hard") & ~F.col("_soft")
    sms_sub = F.coalesce(F.col("sms_status") == "subscribed", F.lit(False))
    push = F.col("push_enabled")
    return cust.select(
        "customer_id", "email_status",
        email_sub.alias("email_subscribed"),
        hard.alias("email_hard_bounce"),
        "sms_status",
        sms_sub.alias("sms_subscribed"),
        "push_devices_count",
        push.alias("push_enabled"),
        F.when(email_sub & ~hard, "email").when(sms_sub, "sms").when(push, "push")
         .otherwise("none").alias("preferred_channel"),
        (email_sub.cast("int") + sms_sub.cast("int") + push.cast("int")).alias("total_channels_subscribed"),
        "email_last_changed_at", "sms_last_changed_at",
    )


def _geo_class(has_home, has_abroad):
    return (F.when(has_home & has_abroad, "Both").when(has_home, "Domestic")
            .when(has_abroad, "International").otherwise("Unknown"))


def geo_segment(olf: DataFrame, stores: DataFrame, home_country: str = "US") -> DataFrame:
    """Domestic / International / Both / Unknown per buyer, digital-only and omni.

    Digital lines use the order's destination country, retail lines the
    country of the order's store (a small dimension, broadcast when its size
    estimate allows)."""
    store_cc = stores.select("store_id", F.col("country_code").alias("store_cc"))
    lines = (olf.where(F.col("customer_id").isNotNull())
             .select("customer_id", "channel", "destination_country_code", "store_id")
             .join(broadcast_if_small(store_cc), "store_id", "left"))
    dest = F.upper(strip("destination_country_code"))
    shop = F.upper(strip("store_cc"))
    country = F.when(F.col("channel") == "digital", F.when(dest != "", dest)) \
               .when(F.col("channel") == "retail", F.when(shop != "", shop))
    digital = F.col("channel") == "digital"
    staged = lines.select("customer_id", digital.alias("digital"), country.alias("cc"))
    home = F.col("cc") == home_country
    abroad = F.col("cc") != home_country
    agg = staged.groupBy("customer_id").agg(
        F.coalesce(F.max(F.col("digital") & home), F.lit(False)).alias("d_home"),
        F.coalesce(F.max(F.col("digital") & abroad), F.lit(False)).alias("d_abroad"),
        F.coalesce(F.max(home), F.lit(False)).alias("o_home"),
        F.coalesce(F.max(abroad), F.lit(False)).alias("o_abroad"),
    )
    return agg.select(
        "customer_id",
        _geo_class(F.col("d_home"), F.col("d_abroad")).alias("digital_geo_segment"),
        _geo_class(F.col("o_home"), F.col("o_abroad")).alias("omni_geo_segment"),
    )


def customer_commerce(olf: DataFrame, stores: DataFrame, as_of, home_country: str = "US",
                      short_days: int = 364, long_days: int = 1095) -> DataFrame:
    """RFM measures and geo segments of every customer with a line, from one
    pass: lines (with their store country, a broadcast dimension) fold to
    (customer, order), then to customer.

    Equal to ``rfm_fact`` joined to ``geo_segment``, with zero measures and
    NULL dates for customers who have lines but no digital or retail order;
    the wide table uses it so lines and orders are joined and shuffled once."""
    asof = ts(as_of)
    store_cc = stores.select("store_id", F.col("country_code").alias("store_cc"))
    lines = (olf.where(F.col("customer_id").isNotNull())
             .join(broadcast_if_small(store_cc), "store_id", "left"))
    dest = F.upper(strip("destination_country_code"))
    shop = F.upper(strip("store_cc"))
    digital = F.col("channel") == "digital"
    cc = F.when(digital, F.when(dest != "", dest)) \
          .when(F.col("channel") == "retail", F.when(shop != "", shop))
    buyer = F.col("processed_at").isNotNull() & F.coalesce(F.col("channel").isin(*BUYER_CHANNELS), F.lit(False))
    per_order = lines.select("customer_id", "order_id", "processed_at", "line_revenue", "qty",
                             digital.alias("digital"), cc.alias("cc"), buyer.alias("buyer")) \
        .groupBy("customer_id", "order_id").agg(
            F.min("processed_at").alias("processed_at"),
            F.max("buyer").alias("buyer"),
            F.sum(F.when(F.col("buyer"), F.col("line_revenue"))).alias("revenue"),
            F.sum(F.when(F.col("buyer"), F.coalesce("qty", F.lit(0)))).alias("units"),
            F.max(F.col("digital") & (F.col("cc") == home_country)).alias("d_home"),
            F.max(F.col("digital") & (F.col("cc") != home_country)).alias("d_abroad"),
            F.max(F.col("cc") == home_country).alias("o_home"),
            F.max(F.col("cc") != home_country).alias("o_abroad"))
    p = F.col("processed_at")
    b = F.col("buyer")
    in_short = b & (p > asof - F.expr(f"INTERVAL {short_days} DAYS")) & (p <= asof)
    in_long = b & (p > asof - F.expr(f"INTERVAL {long_days} DAYS")) & (p <= asof)
    zero_money = F.lit(0).cast(MONEY)
    flag = lambda c: F.coalesce(F.max(c), F.lit(False))
    agg = per_order.groupBy("customer_id").agg(
        F.min(F.when(b, utc_date(p))).alias("first_order_date"),
        F.max(F.when(b, utc_date(p))).alias("last_order_date"),
        F.count(F.when(in_short, True)).alias("orders_last_52_weeks"),
        F.coalesce(F.sum(F.when(in_short, F.col("revenue"))), zero_money).cast(MONEY).alias("revenue_last_52_weeks"),
        F.count(F.when(in_long, True)).alias("total_orders_l3y"),
        F.coalesce(F.sum(F.when(in_long, F.col("revenue"))), zero_money).cast(MONEY).alias("total_revenue_l3y"),
        flag(F.col("d_home")).alias("d_home"), flag(F.col("d_abroad")).alias("d_abroad"),
        flag(F.col("o_home")).alias("o_home"), flag(F.col("o_abroad")).alias("o_abroad"))
    return agg.select(
        "customer_id", "first_order_date", "last_order_date", "orders_last_52_weeks", "revenue_last_52_weeks",
        "total_orders_l3y", "total_revenue_l3y",
        _geo_class(F.col("d_home"), F.col("d_abroad")).alias("digital_geo_segment"),
        _geo_class(F.col("o_home"), F.col("o_abroad")).alias("omni_geo_segment"))


def promo_participation(olf: DataFrame, calendar=PROMO_CALENDAR) -> DataFrame:
    """0/1 flag per buyer and promotion window: any digital or retail line on a
    Pacific date inside the window. The calendar is a handful of literal
    ranges, so each flag is one conditional aggregate, with no join."""
    lines = olf.where(F.col("customer_id").isNotNull() & F.col("channel").isin(*BUYER_CHANNELS))
    d = F.col("order_processed_date_pst")
    aggs = [F.max(F.when(d.between(day(lo), day(hi)), 1).otherwise(0)).cast("int").alias(name)
            for name, lo, hi in calendar]
    return lines.groupBy("customer_id").agg(*aggs)


def order_cadence(olf: DataFrame, as_of, days: int = 1095) -> DataFrame:
    """Mean days between consecutive orders per buyer over a window.

    The mean gap of a sorted sequence telescopes to (last - first) / (n - 1),
    so no per-customer window sort is needed: one aggregation per customer."""
    asof = ts(as_of)
    orders = customer_orders(olf)
    p = F.col("processed_at")
    recent = orders.where((p > asof - F.expr(f"INTERVAL {days} DAYS")) & (p <= asof))
    agg = recent.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min(utc_date(p)).alias("_first"), F.max(utc_date(p)).alias("_last"))
    return agg.select(
        "customer_id", "order_count",
        F.when(F.col("order_count") >= 2,
               F.datediff("_last", "_first") / (F.col("order_count") - 1)).alias("avg_days_between_orders"))


def customer_keys(customer_records: DataFrame) -> DataFrame:
    """Distinct accepted customer ids (stripped key text that is a positive whole number)."""
    return (customer_records.select(whole_positive_int("customer_id").alias("customer_id"))
            .where(F.col("customer_id").isNotNull()).distinct())


def customer_hub(customer_records: DataFrame, with_email: bool = True) -> DataFrame:
    """Accepted customer ids, with the normalised email of each customer's
    latest record that has one, from a single aggregation over the records."""
    if not with_email:
        return customer_keys(customer_records)
    e = email_norm("email")
    rows = customer_records.select(whole_positive_int("customer_id").alias("customer_id"), e.alias("email"),
                                   "updated_at", "record_id").where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.max_by(F.col("email"), F.when(F.col("email").isNotNull(), F.struct("updated_at", "record_id")))
        .alias("email"))


def latest_emails(customer_records: DataFrame) -> DataFrame:
    """Per customer id, the normalised email of its latest record that has one."""
    e = email_norm("email")
    return (customer_records
            .select(whole_positive_int("customer_id").alias("customer_id"), e.alias("email"),
                    "updated_at", "record_id")
            .where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
            .groupBy("customer_id")
            .agg(latest(F.col("email"), F.col("updated_at"), F.col("record_id")).alias("email")))


def loyalty_tiers(customer_attributes: DataFrame, name: str = "loyalty_tier") -> DataFrame:
    """Per customer, the stripped, lower-cased value of its latest loyalty attribute row."""
    rows = customer_attributes.where(F.lower(strip("attribute_name")) == name)
    return (rows.groupBy("customer_id")
            .agg(latest(F.lower(blank_to_null("attribute_value")), F.col("updated_at"), F.col("id"))
                 .alias("loyalty_tier")))


WIDE_COLUMNS = [
    "customer_id", "email", "loyalty_tier", "email_subscribed", "email_hard_bounce", "sms_subscribed",
    "push_enabled", "preferred_channel", "digital_geo_segment", "omni_geo_segment", "first_order_date",
    "last_order_date", "orders_last_52_weeks", "revenue_last_52_weeks", "total_orders_l3y", "total_revenue_l3y",
]

# Defaults for customers missing from a satellite: (value, Spark type).
_PREF_DEFAULTS = {"email_subscribed": (False, "boolean"), "email_hard_bounce": (False, "boolean"),
                  "sms_subscribed": (False, "boolean"), "push_enabled": (False, "boolean"),
                  "preferred_channel": ("none", "string")}
_GEO_DEFAULTS = {"digital_geo_segment": ("Unknown", "string"), "omni_geo_segment": ("Unknown", "string")}
_RFM_DEFAULTS = {"first_order_date": None, "last_order_date": None,
                 "orders_last_52_weeks": (0, "bigint"), "revenue_last_52_weeks": (0, MONEY),
                 "total_orders_l3y": (0, "bigint"), "total_revenue_l3y": (0, MONEY)}


def unified_attributes(customers: DataFrame, *, emails: DataFrame | None = None,
                       loyalty: DataFrame | None = None, preferences: DataFrame | None = None,
                       geo: DataFrame | None = None, rfm: DataFrame | None = None,
                       commerce: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """The wide table: one row per customer id, left-joined to the satellites.

    Only satellites whose columns are requested are joined, so a query that
    needs two measures does not pay for five joins. ``commerce`` (see
    ``customer_commerce``) supplies the RFM and geo columns in one join. Missing satellite rows get
    the documented defaults (false flags, 'none', 'Unknown', zero measures)."""
    wanted = list(columns or WIDE_COLUMNS)
    hub_email = "email" in customers.columns and "email" in wanted and emails is None
    out = customers.select("customer_id", *(["email"] if hub_email else []))
    plan = [
        (emails, {"email": None}),
        (loyalty, {"loyalty_tier": None}),
        (preferences, _PREF_DEFAULTS),
    ]
    if commerce is not None:
        plan.append((commerce, {**_GEO_DEFAULTS, **_RFM_DEFAULTS}))
    else:
        plan += [(geo, _GEO_DEFAULTS), (rfm, _RFM_DEFAULTS)]
    for side, defaults in plan:
        need = [c for c in defaults if c in wanted and not (hub_email and c == "email")]
        if not need:
            continue
        if side is None:
            raise ValueError(f"columns {need} need their satellite table")
        out = out.join(side.select("customer_id", *need), "customer_id", "left")
        for c in need:
            if defaults[c] is not None:
                value, dtype = defaults[c]
                out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value).cast(dtype)))
    return out.select(*[c for c in WIDE_COLUMNS if c in wanted])
