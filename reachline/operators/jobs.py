"""Job-run reports: sync statistics, latest runs, activations, deliveries, dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reachline.operators.common import latest, ts


def newest_runs(runs: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The ``n`` newest runs by ``order``: a bounded top-k."""
    return runs.orderBy(*order).limit(n)


def sync_run_stats(runs: DataFrame, as_of, last_n: int = 1000) -> DataFrame:
    """Counts by status, runs in the last 24 hours, row totals and success
    percent over the newest ``last_n`` sync runs."""
    r = newest_runs(runs.where(F.col("job_kind") == "sync"), last_n,
                    [F.col("started_at").desc(), F.col("run_id").desc()])
    s = F.col("status")
    agg = r.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(s == "completed", True)).alias("completed"),
        F.count(F.when(s == "failed", True)).alias("failed"),
        F.count(F.when(s == "running", True)).alias("running"),
        F.count(F.when(s == "pending", True)).alias("pending"),
        F.count(F.when(F.col("started_at") > ts(as_of) - F.expr("INTERVAL 24 HOURS"), True)).alias("runs_24h"),
        F.sum("rows_synced").alias("rows_synced"), F.sum("rows_failed").alias("rows_failed"))
    pct = F.when(F.col("runs") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("completed").cast("decimal(20,6)") * 100 / F.col("runs"), 2).cast("double"))
    return agg.select("runs", "completed", "failed", "running", "pending", "runs_24h",
                      F.col("rows_synced").cast("bigint"), F.col("rows_failed").cast("bigint"),
                      pct.alias("success_percent"))


def latest_run_per_job(runs: DataFrame, keys=("job_kind", "job_id"), n: int = 1) -> DataFrame:
    """Each job's newest run (latest start, ties to the greatest run id) with
    its run count; with n > 1, its n newest runs."""
    order = F.struct("started_at", "run_id")
    if n == 1:
        cols = ["run_id", "status", "started_at", "completed_at"]
        agg = runs.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("r"),
                                      F.count(F.lit(1)).alias("runs"))
        return agg.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols], "runs")
    w = Window.partitionBy(*keys).orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    return runs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def sync_job_summary(runs: DataFrame) -> DataFrame:
    """Per sync job: newest run, rows synced over completed runs only, run count."""
    r = runs.where(F.col("job_kind") == "sync")
    order = F.struct("started_at", "run_id")
    agg = r.groupBy("job_id").agg(
        F.max_by(F.struct("run_id", "status", "started_at"), order).alias("l"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("rows_synced"))), F.lit(0)).alias("rows_synced"),
        F.count(F.lit(1)).alias("runs"))
    return agg.select("job_id", F.col("l.run_id").alias("latest_run_id"), F.col("l.status").alias("latest_status"),
                      F.col("l.started_at").alias("latest_started_at"), F.col("rows_synced").cast("bigint"), "runs")


def active_activations(activations: DataFrame, segments: DataFrame, connections: DataFrame, segment_id: int | None = None,
                       status: str | None = None, include_inactive: bool = False) -> DataFrame:
    """Activations with the names of their audience and destination, latest update first;
    only active audiences unless one audience is named or inactive ones are asked for.
    A destination that no longer exists leaves its columns NULL."""
    seg = segments.select(F.col("segment_id").cast("bigint").alias("segment_id"), F.col("name").alias("segment_name"),
                          F.col("status").alias("segment_status"))
    target = connections.where("role = 'destination'").select(
        F.col("connection_id").alias("destination_id"), F.col("name").alias("destination_name"),
        F.col("connection_type").alias("destination_type"))
    j = activations.join(seg, "segment_id").join(target, "destination_id", "left")
    if segment_id is not None:
        j = j.where(F.col("segment_id") == segment_id)
    elif not include_inactive:
        j = j.where(F.col("segment_status") == "active")
    if status is not None:
        j = j.where(F.col("status") == status)
    return j.orderBy(F.col("updated_at").desc(), "activation_id")


def message_log(deliveries: DataFrame) -> DataFrame:
    """Sent messages once each, with channel and status in lower case. The channel
    stands in the details or, in older rows, beside them."""
    clean = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    return deliveries.dropDuplicates(["message_id"]).select(
        "message_id", "journey_id", "broadcast_id", "user_id", "template_id",
        F.coalesce(clean("details.type"), clean("channel")).alias("channel"), clean("status").alias("status"),
        F.col("details.recipient").alias("recipient"), F.col("details.subject").alias("subject"), "sent_at", "updated_at")


def delivery_search(deliveries: DataFrame, filters: dict, order: list[Column], limit: int = 50,
                    after: tuple | None = None, keyset: list[str] | None = None) -> DataFrame:
    """Filter a delivery log by exact field values (a list means any of),
    count matches, and return one keyset page after the given sort key."""
    cond = F.lit(True)
    for field, value in filters.items():
        vals = value if isinstance(value, (list, tuple)) else [value]
        cond = cond & F.col(field).isin(*vals)
    hits = deliveries.where(cond)
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    page = hits
    if after is not None and keyset:
        # Strictly after the last seen (descending) key: lexicographic comparison.
        k = F.struct(*[F.col(c) for c in keyset])
        page = page.where(k < F.struct(*[F.lit(v) for v in after]))
    return page.orderBy(*order).limit(limit).crossJoin(total)
