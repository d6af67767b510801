"""Data tests, freshness, table profiles, schema drift and relationship discovery."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from reachline.functions import strip, utc_date
from reachline.operators import profiles as P
from reachline.operators import quality as Q
from reachline.operators.common import ts
from reachline.plans.gold import gold
from reachline.session import new_work_dir
from reachline.sources.files import stored
from reachline.sources.tables import tables

ACCEPTED_STATUSES = ["paid", "partially_paid", "partially_refunded", "refunded", "authorized", "pending", "voided"]
CHECK_AS_OF = "2025-07-01 00:00:00"


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a customer or a processed time."""
    return Q.check_not_null(tables(spark, root)("shop_orders"), ["customer_id", "processed_at"],
                            keep=["order_id", "customer_id", "processed_at"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Record ids that occur more than once."""
    return Q.check_unique(tables(spark, root)("customer_records"), ["record_id"])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Order ids of lines with no order."""
    t = tables(spark, root)
    return Q.check_relationships(t("order_lines"), "order_id", t("shop_orders"), "order_id")


def check_values(spark: SparkSession, root: str) -> DataFrame:
    """Financial statuses outside the accepted list."""
    return Q.check_values(tables(spark, root)("shop_orders"), "financial_status", accepted=ACCEPTED_STATUSES)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose quantity is outside 1 to 100."""
    return Q.check_range(tables(spark, root)("order_lines"), "quantity", 1, 100).select("line_id", "quantity")


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose discounts and duties exceed the gross amount."""
    e = F.col("total_discounts_usd") + F.coalesce(F.col("duties_usd"), F.lit(0)) <= F.col("gross_sales_usd")
    return Q.check_expression(tables(spark, root)("order_lines"), e).select(
        "line_id", "gross_sales_usd", "total_discounts_usd", "duties_usd")


def check_not_blank(spark: SparkSession, root: str) -> DataFrame:
    """Records whose email is blank."""
    return Q.check_not_blank(tables(spark, root)("customer_records"), "email").select("record_id", "email")


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Record sources with less than 90% of emails filled."""
    return Q.check_completeness(tables(spark, root)("customer_records"), "email", 0.9, 1.0, ["source"])


def check_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose runs all have one status."""
    return Q.check_not_constant(tables(spark, root)("job_runs"), "status", ["job_kind", "job_id"])


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days whose uncancelled order count differs from the line fact's order count."""
    layer = gold(spark, root)
    a = layer.t("shop_orders").where(F.col("cancelled_at").isNull())
    b = layer.olf().select("order_id", "order_processed_date").distinct()
    return Q.check_row_counts(a, b, utc_date("processed_at"), F.col("order_processed_date"), group_name="day")


def check_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids with different row counts in attributes and consents."""
    t = tables(spark, root)
    return Q.check_cardinality(t("customer_attributes"), "customer_id", t("consent_changes"), "customer_id")


def check_table_equality(spark: SparkSession, root: str) -> DataFrame:
    """(order, customer) pairs in only one of the orders and the line fact."""
    layer = gold(spark, root)
    out = Q.check_table_equality(layer.t("shop_orders"), layer.olf(), ["order_id", "customer_id"])
    return out.select("side", "order_id", "customer_id")


def check_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Store order days that do not follow the previous day."""
    o = tables(spark, root)("shop_orders").where(F.col("store_id").isNotNull() & F.col("processed_at").isNotNull())
    days = o.select("store_id", utc_date("processed_at").alias("day")).distinct()
    return Q.check_sequence(days, "day", 1, "day", ["store_id"], previous_col="previous_day")


def check_exclusive_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Address history versions with NULL, inverted, empty or overlapping ranges."""
    h = P.scd2_history(tables(spark, root)("customer_records"))
    return Q.check_exclusive_ranges(h, "effective_from", "effective_to", ["customer_id"]).select(
        "customer_id", "effective_from", "effective_to", "reason")


def check_recency(spark: SparkSession, root: str) -> DataFrame:
    """Record sources without an update in 30 days."""
    return Q.check_recency(tables(spark, root)("customer_records"), "updated_at", CHECK_AS_OF, 30, ["source"])


DECLARED_CHECKS = {
    "check_not_null": check_not_null, "check_unique": check_unique,
    "check_relationships": check_relationships, "check_values": check_values, "check_range": check_range,
    "check_expression": check_expression, "check_not_blank": check_not_blank,
    "check_completeness": check_completeness, "check_not_constant": check_not_constant,
    "check_row_counts": check_row_counts, "check_cardinality": check_cardinality,
    "check_table_equality": check_table_equality, "check_sequence": check_sequence,
    "check_exclusive_ranges": check_exclusive_ranges, "check_recency": check_recency,
}


class DataTestFailure(RuntimeError):
    pass


def run_checks(spark: SparkSession, checks: dict[str, DataFrame], out_dir: str,
               fail_on_error: bool = False) -> DataFrame:
    """Write every test's failing rows, then a report of failures per test.

    All tests run as one job: each failing row is kept as JSON text tagged
    with its test and written to a table partitioned by test name, so each
    test's rows can be inspected on their own. The report counts the written
    rows per test (tests with none are passes). The run's own row has the
    status ``failed`` and a ``_FAILED`` marker is written when any test fails; with ``fail_on_error`` the run also raises."""
    from reachline.sources.versions import write_text_atomic
    tagged = None
    for name, rows in checks.items():
        part = rows.select(F.lit(name).alias("check_name"),
                           F.to_json(F.struct(*[F.col(c) for c in rows.columns]),
                                     {"ignoreNullFields": "false"}).alias("row"))
        tagged = part if tagged is None else tagged.unionByName(part)
    tagged.write.mode("overwrite").partitionBy("check_name").parquet(f"{out_dir}/failures")
    # A declared schema, as nothing is written when every test passes.
    counts = spark.read.schema("row string, check_name string").parquet(f"{out_dir}/failures").groupBy("check_name").agg(
        F.count(F.lit(1)).alias("failures"))
    names = spark.createDataFrame([(n,) for n in checks], "check_name string")
    report = names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    report = report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    stored = spark.read.parquet(f"{out_dir}/report")
    failed = stored.where(F.col("status") == "fail").count()
    spark.createDataFrame([("failed" if failed else "passed", len(checks), failed)],
                          "status string, tests int, tests_failed bigint").write.mode("overwrite").parquet(
        f"{out_dir}/run")
    if failed:
        write_text_atomic(spark, f"{out_dir}/_FAILED", "data tests failed\n")
        if fail_on_error:
            raise DataTestFailure(f"data tests failed; see {out_dir}/failures")
    return stored


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """All declared data tests with failures per test."""
    checks = {name: fn(spark, root) for name, fn in DECLARED_CHECKS.items()}
    return run_checks(spark, checks, new_work_dir(spark, "data_quality"))


#: Tests declared for the marts: columns never null, keys, ranges and accepted values.
MART_TESTS = {
    "profile_360": {"not_null": ["customer_id", "external_id"], "unique": ["customer_id", "external_id"]},
    "segment_health": {"not_null": ["segment_id", "name"], "unique": ["segment_id"],
                       "accepted_range": {"members": (0, None)}},
    "activation_performance": {"not_null": ["job_id"], "unique": ["job_id"], "accepted_range": {"total_runs": (0, None)}},
    "latest_insight": {"not_null": ["customer_id"], "unique": ["customer_id"], "accepted_range": {"churn_score": (0, 1)},
                       "accepted_values": {"priority": ["priority_followup", "monitor", "healthy"]}},
    "flatten_recommendations": {"not_null": ["run_id", "goal", "recommendation_index"]},
}


def mart_checks(built: dict[str, DataFrame], declared: dict = MART_TESTS) -> dict[str, DataFrame]:
    """The failing rows of every declared test, named ``mart column test``."""
    checks = {}
    for mart, tests in declared.items():
        rows = built[mart]
        for c in tests.get("not_null", []):
            checks[f"{mart} {c} not_null"] = Q.check_not_null(rows, [c])
        for c in tests.get("unique", []):
            checks[f"{mart} {c} unique"] = Q.check_unique(rows, [c])
        for c, (low, high) in tests.get("accepted_range", {}).items():
            checks[f"{mart} {c} accepted_range"] = Q.check_range(rows, c, low, high)
        for c, values in tests.get("accepted_values", {}).items():
            checks[f"{mart} {c} accepted_values"] = Q.check_values(rows, c, accepted=values)
    return checks


def mart_tests(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Build the marts once and run every test declared for them. Failing rows are kept
    for inspection and the run is recorded as failed; with ``fail_on_error`` it also raises."""
    from reachline.plans import marts
    built = {name: stored(getattr(marts, name)(spark, root), name) for name in MART_TESTS}
    report = run_checks(spark, mart_checks(built), new_work_dir(spark, "mart_tests"), fail_on_error)
    part = F.split("check_name", " ")
    return report.select(part[0].alias("mart"), part[1].alias("column"), part[2].alias("test"), "failures", "status")


# ---------------------------------------------------------------------------
# Freshness and health
# ---------------------------------------------------------------------------

FRESHNESS_COLUMNS = ["updated_at", "received_at", "changed_at", "started_at", "created_at", "occurred_at",
                     "computed_at", "processed_at"]
HEALTH_TABLES = ["customer_records", "shop_orders", "web_events", "consent_changes", "job_runs", "stores"]
HEALTH_AS_OF = "2025-06-30 18:00:00"


def table_freshness_of(frames: dict[str, DataFrame], as_of, tz: str = "America/Los_Angeles",
                       with_rows: bool = False) -> DataFrame:
    """Newest value of each table's first present freshness column, and
    whether it is on or after the local midnight that starts as_of's day.

    One aggregate per table (which also counts rows when asked), unioned
    into a single job."""
    local_midnight = F.to_utc_timestamp(F.date_trunc("day", F.from_utc_timestamp(ts(as_of), tz)), tz)
    parts = []
    for name, df in frames.items():
        col = next((c for c in FRESHNESS_COLUMNS if c in df.columns), None)
        newest = F.max(F.col(col).cast("timestamp")) if col else F.lit(None).cast("timestamp")
        aggs = [newest.alias("newest")]
        if with_rows:
            aggs.append(F.count(F.lit(1)).alias("rows"))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"),
                                          F.lit(col).cast("string").alias("column"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("newest").isNull(), "unknown").when(F.col("newest") >= local_midnight, "ok") \
        .otherwise("stale")
    cols = ["table_name", "column", "newest", status.alias("status")] + (["rows"] if with_rows else [])
    return out.select(*cols)


def freshness_totals(report: DataFrame) -> DataFrame:
    """Tables per freshness status."""
    return report.groupBy("status").agg(F.count(F.lit(1)).alias("tables"))


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest timestamp and freshness status per table, with totals written."""
    t = tables(spark, root)
    out = table_freshness_of({n: t(n) for n in HEALTH_TABLES}, HEALTH_AS_OF)
    work = new_work_dir(spark, "freshness")
    out.write.parquet(f"{work}/report")
    stored = spark.read.parquet(f"{work}/report")
    freshness_totals(stored).write.parquet(f"{work}/totals")
    return stored


def model_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Freshness and row counts per table, with totals written."""
    t = tables(spark, root)
    out = table_freshness_of({n: t(n) for n in HEALTH_TABLES}, HEALTH_AS_OF, with_rows=True)
    work = new_work_dir(spark, "model_health")
    out.write.parquet(f"{work}/report")
    stored = spark.read.parquet(f"{work}/report")
    stored.groupBy("status").agg(F.count(F.lit(1)).alias("tables"), F.sum("rows").alias("rows")) \
        .write.parquet(f"{work}/totals")
    return stored


# ---------------------------------------------------------------------------
# Table profiles, schema drift, relationships
# ---------------------------------------------------------------------------

BOOL_WORDS = ("true", "false", "1", "0", "yes", "no")
# Plain decimal numbers (no exponent), as a column's apparent type and as
# the text a double column accepts.
NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count, non-empty count and apparent type of every column, from
    one aggregation over the whole table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        text = strip(F.col(c).cast("string"))
        nonempty = text.isNotNull() & (text != "")
        aggs += [
            F.count(F.when(nonempty, True)).alias(f"n{i}"),
            F.bool_and(F.when(nonempty, F.lower(text).isin(*BOOL_WORDS))).alias(f"b{i}"),
            F.bool_and(F.when(nonempty, text.rlike(DATE_SHAPE)
                              & F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()))
            .alias(f"d{i}"),
            F.bool_and(F.when(nonempty, text.rlike(NUMBER_SHAPE))).alias(f"x{i}"),
        ]
    wide = df.agg(*aggs)
    entries = []
    for i, c in enumerate(df.columns):
        kind = (F.when(F.col(f"n{i}") == 0, "string").when(F.col(f"b{i}"), "boolean")
                .when(F.col(f"d{i}"), "date").when(F.col(f"x{i}"), "number").otherwise("string"))
        entries.append(F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("non_empty"),
                                kind.alias("apparent_type")))
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                       F.explode(F.array(*entries)).alias("e")) \
        .select("table_name", "e.column", "rows", "e.non_empty", "e.apparent_type")


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and apparent column types of the record and ticket files."""
    t = tables(spark, root)
    return profile_table("customer_records", t("customer_records")).unionByName(
        profile_table("support_tickets", t("support_tickets")))


PREVIOUS_RECORD_SCHEMA = ("record_id bigint, customer_id string, email string, phone string, first_name string, "
                          "last_name string, zip string, lifetime_value double, is_subscribed boolean, "
                          "updated_at timestamp")


def _fits(text, dtype: str):
    s = strip(text)
    if dtype == "boolean":
        return F.lower(s).isin("true", "false")
    if dtype in ("double", "float"):
        return s.rlike(NUMBER_SHAPE) | (F.lower(s) == "nan")
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return s.rlike(r"^[+-]?\d+$")
    if dtype == "timestamp":
        return F.try_to_timestamp(s).isNotNull()
    if dtype == "date":
        return F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).isNotNull()
    return F.lit(True)


def schema_drift_of(df: DataFrame, previous: StructType) -> DataFrame:
    """Columns added, removed and retyped against a stored schema (names
    compared case-insensitively), with rows that no longer fit the old type."""
    spark = df.sparkSession
    new = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
    old = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in previous.fields}
    changes = []
    for k, (name, t) in old.items():
        if k not in new:
            changes.append((name, "removed", t, None))
        elif new[k][1] != t:
            changes.append((new[k][0], "type_changed", t, new[k][1]))
    for k, (name, t) in new.items():
        if k not in old:
            changes.append((name, "added", None, t))
    schema = "column string, change string, old_type string, new_type string"
    diff = spark.createDataFrame(changes, schema)
    retyped = [(c, o) for c, ch, o, _ in changes if ch == "type_changed"]
    if not retyped:
        return diff.withColumn("rows_not_fitting", F.lit(None).cast("bigint"))
    counts = df.agg(*[F.count(F.when(F.col(c).isNotNull() & ~_fits(F.col(c).cast("string"), o), True)).alias(c)
                      for c, o in retyped])
    stack = ", ".join(f"'{c}', `{c}`" for c, _ in retyped)
    fit = counts.selectExpr(f"stack({len(retyped)}, {stack}) as (column, rows_not_fitting)")
    return diff.join(F.broadcast(fit), "column", "left").select(
        "column", "change", "old_type", "new_type", F.col("rows_not_fitting").cast("bigint"))


def schema_drift_impact(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or retyped since the stored record schema."""
    df = tables(spark, root)("customer_records")
    previous = StructType.fromDDL(PREVIOUS_RECORD_SCHEMA)
    out = schema_drift_of(df, previous)
    from reachline.sources.versions import write_text_atomic
    work = new_work_dir(spark, "schema")
    write_text_atomic(spark, f"{work}/customer_records.schema.json", json.dumps(df.schema.jsonValue()))
    return out


RELATIONSHIP_TABLES = ["customer_records", "customer_attributes", "shop_orders", "order_lines", "support_tickets",
                       "web_events", "consent_changes", "audience_defs", "segment_members", "insight_responses",
                       "job_runs", "stores"]


def discover_relationships_of(frames: dict[str, DataFrame]) -> DataFrame:
    """For every ``x_id`` column (not its table's first), guess tables x, xs,
    x_dim, x_fact and score each guess by the share of distinct keys found
    in the candidate's first column."""
    parts = []
    for name, df in frames.items():
        for c in df.columns[1:]:
            if not c.endswith("_id"):
                continue
            x = c[:-3]
            for cand in (x, x + "s", x + "_dim", x + "_fact"):
                if cand not in frames:
                    continue
                target = frames[cand]
                keys = df.select(F.col(c).alias("k")).where(F.col("k").isNotNull()).distinct()
                parent = target.select(F.col(target.columns[0]).try_cast(df.schema[c].dataType).alias("k")).distinct() \
                    .withColumn("_hit", F.lit(True))
                scored = keys.join(parent, "k", "left").agg(
                    (F.count("_hit") / F.count(F.lit(1))).alias("matched_share"), F.count(F.lit(1)).alias("_n"))
                parts.append(scored.select(F.lit(name).alias("table_name"), F.lit(c).alias("column"),
                                           F.lit(cand).alias("candidate"),
                                           F.when(F.col("_n") > 0, F.col("matched_share")).alias("matched_share")))
    if not parts:
        spark = next(iter(frames.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column string, candidate string, matched_share double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discover_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Likely parent tables of id columns, scored by key coverage."""
    t = tables(spark, root)
    return discover_relationships_of({n: t(n) for n in RELATIONSHIP_TABLES})
