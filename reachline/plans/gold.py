"""Customer gold layer jobs and the audience and metric queries over its wide table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from reachline.operators import gold as G
from reachline.session import new_work_dir
from reachline.sources.tables import TableFolder, tables

AS_OF = "2025-07-01 00:00:00"


class GoldLayer:
    """Lazy gold-layer satellites over one folder of raw tables."""

    def __init__(self, t: TableFolder, as_of: str = AS_OF):
        self.t = t
        self.as_of = as_of
        self._olf = None

    def olf(self) -> DataFrame:
        if self._olf is None:
            self._olf = G.order_line_fact(self.t("order_lines"), self.t("shop_orders"))
        return self._olf

    def rfm(self) -> DataFrame:
        return G.rfm_fact(self.olf(), self.as_of)

    def preferences(self) -> DataFrame:
        return G.contact_preferences(self.t("consent_changes"))

    def geo(self) -> DataFrame:
        return G.geo_segment(self.olf(), self.t("stores"))

    def commerce(self) -> DataFrame:
        return G.customer_commerce(self.olf(), self.t("stores"), self.as_of)

    def promo(self) -> DataFrame:
        return G.promo_participation(self.olf())

    def wide(self, columns: list[str] | None = None) -> DataFrame:
        cols = columns or G.WIDE_COLUMNS
        need = set(cols)
        need_geo = bool(need & set(G._GEO_DEFAULTS))
        need_rfm = bool(need & set(G._RFM_DEFAULTS))
        return G.unified_attributes(
            G.customer_hub(self.t("customer_records"), with_email="email" in need),
            loyalty=G.loyalty_tiers(self.t("customer_attributes")) if "loyalty_tier" in need else None,
            preferences=self.preferences() if need & set(G._PREF_DEFAULTS) else None,
            # Geo and RFM columns together come from one pass over the lines;
            # either alone from its own, lighter aggregation.
            commerce=self.commerce() if need_geo and need_rfm else None,
            geo=self.geo() if need_geo and not need_rfm else None,
            rfm=self.rfm() if need_rfm and not need_geo else None,
            columns=cols,
        )


def gold(spark: SparkSession, root: str, as_of: str = AS_OF) -> GoldLayer:
    """The gold layer over a folder of raw tables, as of a date."""
    return GoldLayer(tables(spark, root), as_of)


def write_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, bucketed and sorted on ``key``, and
    return it read through the session catalog so the bucketing is known."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory":
        # Only the session's own in-memory catalog is used; with an external
        # metastore the table is written as plain Parquet instead.
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    try:
        df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
        return spark.table(table)
    except Exception:
        # A catalog that refuses the table still gets the data, unbucketed.
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def build_customer_gold(layer: GoldLayer, out_dir: str) -> dict[str, str]:
    """Write the gold tables once: order_line_fact, rfm, contact preferences,
    geo segments, promotions, the wide table and the stored marketing rollup.

    The wide table is written once and read back for the rollup, so the joins
    run a single time. Fails when the wide table is not one row per customer."""
    spark = layer.t.spark
    paths = {name: f"{out_dir}/{name}" for name in
             ("order_line_fact", "rfm_fact", "contact_preferences", "geo_segment",
              "promo_participation", "customer_unified_attr", "marketing_rollup")}
    olf_path = paths["order_line_fact"]
    layer.olf().write.mode("overwrite").parquet(olf_path)
    # Later satellites read the written fact instead of re-joining lines and orders.
    layer._olf = spark.read.parquet(olf_path)
    # Per-customer satellites are stored bucketed on customer_id with as many
    # buckets as shuffle partitions: the wide-table join then reads them
    # co-partitioned with the aggregated hub instead of shuffling each again.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = uuid.uuid4().hex[:8]
    satellites = {}
    for name, frame in (("rfm_fact", layer.rfm()), ("contact_preferences", layer.preferences()),
                        ("geo_segment", layer.geo())):
        satellites[name] = write_bucketed(frame, paths[name], f"gold_{name}_{tag}", "customer_id", buckets)
    layer.promo().write.mode("overwrite").parquet(paths["promo_participation"])
    wide = G.unified_attributes(
        G.customer_hub(layer.t("customer_records")),
        loyalty=G.loyalty_tiers(layer.t("customer_attributes")),
        preferences=satellites["contact_preferences"],
        geo=satellites["geo_segment"],
        rfm=satellites["rfm_fact"],
    )
    # Each file is stored sorted by 52-week revenue (no extra shuffle), so
    # value filters (top-n, VIP and lapsed lists) skip Parquet row groups by
    # their min/max statistics.
    wide.sortWithinPartitions(F.col("revenue_last_52_weeks").desc()) \
        .write.mode("overwrite").parquet(paths["customer_unified_attr"])
    stored = spark.read.parquet(paths["customer_unified_attr"])
    dup = stored.groupBy("customer_id").count().where("count > 1").limit(1).count()
    if dup:
        raise RuntimeError("wide table holds more than one row for some customer")
    from reachline.operators.metrics import marketing_rollup as rollup
    rollup(stored).write.mode("overwrite").parquet(paths["marketing_rollup"])
    return paths


def customer_gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the gold layer; return the stored wide table."""
    paths = build_customer_gold(gold(spark, root), new_work_dir(spark, "customer_gold"))
    return spark.read.parquet(paths["customer_unified_attr"])


def order_line_fact(spark: SparkSession, root: str) -> DataFrame:
    """One revenue row per line of every uncancelled order."""
    return gold(spark, root).olf().select(*G.ORDER_LINE_FACT_COLUMNS)


def rfm_fact(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary measures per buyer as of 2025-07-01."""
    return gold(spark, root).rfm()


def contact_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Current email, SMS and push state per customer from the consent log."""
    return G.contact_preferences(tables(spark, root)("consent_changes"))


def geo_segment(spark: SparkSession, root: str) -> DataFrame:
    """Domestic, International, Both or Unknown per buyer, digital-only and omni."""
    return gold(spark, root).geo()


def promo_participation(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer, whether they bought in each promotion window."""
    return gold(spark, root).promo()


def order_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Mean days between consecutive orders over three years, per buyer."""
    return G.order_cadence(gold(spark, root).olf(), AS_OF)
