"""Application marts, AI insight tables, scoring and write-back jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from reachline.operators import insights as I
from reachline.operators import marts as M
from reachline.operators import quality as Q
from reachline.operators import reshape as R
from reachline.plans.gold import AS_OF, gold
from reachline.plans.profiles import profiles
from reachline.session import new_work_dir
from reachline.sources.tables import tables
from reachline.sources.versions import POINTER, current_version, write_text_atomic, write_version


def _pivot(spark, root):
    return M.attribute_pivot(M.stage_attributes(tables(spark, root)("customer_attributes")))


def _p360(spark, root):
    return M.profile_360(profiles(spark, root), _pivot(spark, root), tables(spark, root)("web_events"))


def attribute_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per customer of its text and numeric attributes."""
    return _pivot(spark, root)


def profile_360(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with pivoted attributes, event count and last event time."""
    return _p360(spark, root)


def segment_health(spark: SparkSession, root: str) -> DataFrame:
    """Per saved audience: members, last compute, member value and recent activity."""
    t = tables(spark, root)
    return M.segment_health(t("audience_defs"), t("segment_members"), _p360(spark, root), t("web_events"), AS_OF)


def activation_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per activation: run outcomes, customer counters, last start and finish, destination."""
    return M.activation_performance(tables(spark, root)("job_runs"))


def _insights(spark, root):
    return I.flatten_insights(tables(spark, root)("insight_responses"))


def _recs(spark, root):
    return I.flatten_recommendations(tables(spark, root)("insight_responses"))


def insights_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the insights and recommendations tables and quarantine unreadable
    responses; return the insights table."""
    resp = tables(spark, root)("insight_responses")
    work = new_work_dir(spark, "insights")
    I.flatten_insights(resp).write.parquet(f"{work}/insights")
    I.flatten_recommendations(resp).write.parquet(f"{work}/recommendations")
    I.unreadable_responses(resp).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/insights")


def flatten_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """One row per recommended audience in each recommendation response."""
    return _recs(spark, root)


def latest_insight(spark: SparkSession, root: str) -> DataFrame:
    """The newest profile analysis per customer with a follow-up priority."""
    return I.latest_insight(_insights(spark, root))


def recommendation_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each recommendation with its goal's total and high-priority counts."""
    return I.recommendation_rollup(_recs(spark, root))


def writeback_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Newest high-churn analysis per customer, filtered before choosing the newest."""
    c = I.writeback_candidates(_insights(spark, root), churn_level="high", min_churn=0.3, max_churn=1.0)
    return c.select("customer_id", "response_id", "run_id", "churn_score", "churn_level", "created_at")


def writeback_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the churn-risk score back as an attribute: new attribute-store
    version, plus an audit row of candidate, inserted, updated and failed counts."""
    t = tables(spark, root)
    cands = I.writeback_candidates(_insights(spark, root), churn_level="high", min_churn=0.3, max_churn=1.0)
    actions = I.writeback_apply(t("customer_attributes"), cands, "churn_risk_score", "number", field="churn_score")
    work = new_work_dir(spark, "writeback")
    actions.write.parquet(f"{work}/actions")
    stored = spark.read.parquet(f"{work}/actions")
    attrs = t("customer_attributes")
    replaced = attrs.join(stored.select("customer_id", "attribute_name"), ["customer_id", "attribute_name"],
                          "left_anti")
    new_rows = stored.select(F.lit(None).cast("bigint").alias("id"), "customer_id", "attribute_name",
                             "attribute_value", "attribute_type", F.lit(None).cast("int").alias("source_connection_id"),
                             F.lit("churn_score").alias("source_field"),
                             F.to_timestamp(F.lit(AS_OF)).alias("updated_at"))
    write_version(replaced.unionByName(new_rows), f"{work}/attribute_store")
    stored.agg(F.count(F.lit(1)).alias("candidates"),
               F.count(F.when(F.col("action") == "insert", True)).alias("inserted"),
               F.count(F.when(F.col("action") == "update", True)).alias("updated"),
               F.lit(0).cast("bigint").alias("failed")).write.parquet(f"{work}/audit")
    return stored


def _scores(spark, root):
    return I.score_customers(_pivot(spark, root), tables(spark, root)("support_tickets"))


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Churn and engagement scores and a value segment per customer."""
    return _scores(spark, root).drop("value")


def recommend_goals(spark: SparkSession, root: str) -> DataFrame:
    """A marketing goal and priority per scored customer."""
    return I.recommend_goals(_scores(spark, root))


def recency_signals(spark: SparkSession, root: str) -> DataFrame:
    """Churn risk, high value and recent activity flags per buyer."""
    return I.recency_signals(gold(spark, root).rfm())


def unpivot_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The attribute pivot back as (customer, field, text value) rows."""
    pivot = _pivot(spark, root)
    conv = lambda c, dtype: R.double_text(c) if dtype == "double" else F.col(c).cast("string")
    return R.unpivot_columns(pivot, keep=["customer_id"], value_expr=conv)


def read_mart(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A mart as the last successful build left it."""
    return spark.read.parquet(f"{current_version(spark, store)}/build/{name}")


def activation_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mart build: stage, build marts, test them, publish them."""
    return build_marts(spark, tables(spark, root), profiles(spark, root), new_work_dir(spark, "activation_marts"))


#: Tables staged for the marts, besides the merged profiles.
STAGED = ["customer_attributes", "web_events", "audience_defs", "segment_members", "job_runs", "insight_responses"]


def build_marts(spark: SparkSession, t, known: DataFrame, store: str) -> DataFrame:
    """Build all marts from the tables ``t(name)`` into a lasting store.

    Each build has its own folder. One pointer names the current one for all
    marts and moves only when every data test passes; a failing build raises and
    leaves the previous marts in place."""
    build_id = f"build-{uuid.uuid4().hex[:12]}"
    work = f"{store}/{build_id}"
    staged = M.stage_tables({"customer_profiles": known, **{name: t(name) for name in STAGED}})
    for name, df in staged.items():
        df.write.parquet(f"{work}/staging/{name}")
        staged[name] = spark.read.parquet(f"{work}/staging/{name}")
    known, sa, se = staged["customer_profiles"], staged["customer_attributes"], staged["web_events"]
    pivot = M.attribute_pivot(sa)
    pivot.write.parquet(f"{work}/build/attribute_pivot")
    pivot = spark.read.parquet(f"{work}/build/attribute_pivot")
    p360 = M.profile_360(known, pivot, se)
    p360.write.parquet(f"{work}/build/profile_360")
    p360 = spark.read.parquet(f"{work}/build/profile_360")
    marts = {
        "segment_health": M.segment_health(staged["audience_defs"], staged["segment_members"], p360, se, AS_OF),
        "activation_performance": M.activation_performance(staged["job_runs"]),
        "latest_insight": I.latest_insight(I.flatten_insights(staged["insight_responses"])),
        "recommendation_rollup": I.recommendation_rollup(I.flatten_recommendations(staged["insight_responses"])),
    }
    for name, df in marts.items():
        df.write.parquet(f"{work}/build/{name}")
    built = {n: spark.read.parquet(f"{work}/build/{n}") for n in
             ["attribute_pivot", "profile_360", *marts]}
    keys = {"attribute_pivot": ["customer_id"], "profile_360": ["customer_id"], "segment_health": ["segment_id"],
            "activation_performance": ["job_id"], "latest_insight": ["customer_id"],
            "recommendation_rollup": ["response_id", "recommendation_index"]}
    tests = {}
    for name, k in keys.items():
        tests[f"{name}_not_null"] = Q.check_not_null(built[name], k)
        tests[f"{name}_unique"] = Q.check_unique(built[name], k)
    parents = {"attribute_pivot": "customer_attributes", "segment_health": "audience_defs", "activation_performance": "job_runs",
               "latest_insight": "insight_responses", "recommendation_rollup": "insight_responses"}
    for name, parent in parents.items():
        tests[f"{name}_parent_exists"] = Q.check_relationships(built[name], keys[name][0], staged[parent], keys[name][0])
    tests["profile_360_parent_exists"] = Q.check_relationships(built["profile_360"], "external_id", known, "external_id")
    tests["profile_360_event_count_range"] = Q.check_range(built["profile_360"], "event_count", 0, None)
    tests["segment_health_members_range"] = Q.check_range(built["segment_health"], "members", 0, None)
    tests["activation_runs_range"] = Q.check_range(built["activation_performance"], "total_runs", 0, None)
    tests["latest_insight_churn_range"] = Q.check_range(built["latest_insight"], "churn_score", 0, 1)
    tests["latest_insight_priority_values"] = Q.check_values(
        built["latest_insight"], "priority", ["priority_followup", "monitor", "healthy"])
    failed = [name for name, df in tests.items() if df.limit(1).count()]
    if failed:
        raise RuntimeError(f"mart tests failed, previous marts kept: {', '.join(failed)}")
    write_text_atomic(spark, f"{store}/{POINTER}", build_id)
    return built["profile_360"]
