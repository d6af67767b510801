"""Run-log reports: sync statistics, latest runs, activations, deliveries,
customer counters and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reachline.operators import jobs as J
from reachline.operators import profiles as P
from reachline.operators.common import latest, ts
from reachline.plans.profiles import profiles
from reachline.sources.tables import tables

RUNS_AS_OF = "2025-07-01 00:00:00"
STATS_AS_OF = "2025-06-20 12:00:00"


def sync_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Status counts, last-day runs, row totals and success percent over the newest 1,000 sync runs."""
    return J.sync_run_stats(tables(spark, root)("job_runs"), RUNS_AS_OF, last_n=1000)


def latest_run_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Each job's newest run and its run count."""
    return J.latest_run_per_job(tables(spark, root)("job_runs"))


def sync_job_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sync job: newest run and rows synced by completed runs."""
    return J.sync_job_summary(tables(spark, root)("job_runs"))


def activations_from_runs(runs: DataFrame) -> DataFrame:
    """The activation table as the run log describes it: one row per
    activation job with its audience, destination, last status and update."""
    r = runs.where(F.col("job_kind") == "activation")
    order = F.struct("started_at", "run_id")
    return r.groupBy(F.col("job_id").alias("activation_id")).agg(
        F.max_by(F.struct("segment_id", "destination_type", "status", "started_at"), order).alias("l"),
        F.sum("rows_synced").alias("total_synced")).select(
        "activation_id", F.col("l.segment_id").alias("segment_id"),
        F.col("l.destination_type").alias("destination_type"), F.col("l.status").alias("status"),
        F.col("l.started_at").alias("last_sync_at"), F.coalesce("total_synced", F.lit(0)).alias("total_synced"))


def active_activations(spark: SparkSession, root: str) -> DataFrame:
    """Activations of active audiences with audience and destination names, latest first."""
    t = tables(spark, root)
    return J.active_activations(t("activations"), t("audience_defs"), t("connections")).select(
        "activation_id", "name", "segment_id", "segment_name", "destination_id", "destination_name", "destination_type",
        "frequency", "status", "last_sync_at", "last_sync_count", "total_synced", "updated_at")


def delivery_search(spark: SparkSession, root: str) -> DataFrame:
    """Journey messages by email or SMS that did not reach a known customer: newest
    first, the first page of 50 with the number of all hits."""
    log = J.message_log(tables(spark, root)("message_deliveries")).where("journey_id is not null and user_id is not null")
    return J.delivery_search(log, {"channel": ["email", "sms"], "status": ["failed", "bounced"]},
                             [F.col("sent_at").desc(), F.col("message_id").desc()], limit=50)


def customer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline counters: profiles, added today and this week, attributes per
    customer and the five largest identity sources."""
    t = tables(spark, root)
    p = profiles(spark, root)
    now = ts(STATS_AS_OF)
    midnight = F.to_timestamp(F.to_date(now))
    week = midnight - F.expr("INTERVAL 7 DAYS")
    f = F.col("first_record_at")
    head = p.agg(F.count(F.lit(1)).alias("total_profiles"),
                 F.count(F.when((f >= midnight) & (f <= now), True)).alias("added_today"),
                 F.count(F.when((f >= week) & (f <= now), True)).alias("added_this_week"))
    attrs = t("customer_attributes").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("customer_id").alias("_c"))
    attrs = attrs.select(F.when(F.col("_c") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("_n").cast("decimal(20,6)") / F.col("_c"), 1).cast("double")).alias("attributes_per_customer"))
    src = P.link_identities(t("customer_records")).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    top = src.agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("source")))), 1, 5)
                  .alias("s")).select(F.transform("s", lambda x: x["source"]).alias("top_sources"))
    return head.crossJoin(attrs).crossJoin(top)


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard counters with the five largest audiences and the five most
    recently synced activations, each list built from a bounded top-k."""
    t = tables(spark, root)
    day_start = F.to_timestamp(F.to_date(ts(RUNS_AS_OF) - F.expr("INTERVAL 1 DAYS")))
    defs = t("audience_defs")
    members = t("segment_members").select("segment_id", "customer_id").distinct()
    sizes = members.groupBy("segment_id").agg(F.count(F.lit(1)).alias("members"))
    acts = activations_from_runs(t("job_runs"))
    counters = profiles(spark, root).agg(F.count(F.lit(1)).alias("total_customers")) \
        .crossJoin(defs.agg(F.count(F.lit(1)).alias("total_segments"),
                            F.count(F.when(F.col("status") == "active", True)).alias("active_segments"))) \
        .crossJoin(members.agg(F.count(F.lit(1)).alias("total_memberships"),
                               F.count_distinct("customer_id").alias("customers_in_segments"))) \
        .crossJoin(acts.agg(F.count(F.lit(1)).alias("total_activations"),
                            F.count(F.when(F.col("status") == "completed", True)).alias("healthy_activations"),
                            F.count(F.when(F.col("last_sync_at") >= day_start, True)).alias("syncs_today"),
                            F.coalesce(F.sum("total_synced"), F.lit(0)).alias("total_synced")))
    largest = sizes.join(defs.select("segment_id", "name"), "segment_id") \
        .orderBy(F.col("members").desc(), "segment_id").limit(5) \
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("members")).alias("k"), "segment_id", "name", "members")))
             .alias("_s")) \
        .select(F.transform("_s", lambda x: F.struct(x["segment_id"].alias("segment_id"), x["name"].alias("name"),
                                                     x["members"].alias("members"))).alias("top_segments"))
    recent = acts.orderBy(F.col("last_sync_at").desc(), "activation_id").limit(5) \
        .agg(F.reverse(F.sort_array(F.collect_list(F.struct("last_sync_at", "activation_id", "segment_id", "status"))))
             .alias("latest_activations"))
    return counters.crossJoin(largest).crossJoin(recent)
