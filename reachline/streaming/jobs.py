"""Streaming sync, profile upkeep and daily traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reachline.functions import strip, utc_date
from reachline.operators import activation as X
from reachline.session import path_exists, use_utc
from reachline.sources.versions import read_current, write_version


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file source stream with the schema of what is already there."""
    use_utc(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not path_is_dir(spark, path):
        # A single file is streamed through a glob that matches only it, so
        # the source watches its folder rather than treating the file as one.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _run(query_builder, checkpoint: str, available_now: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    handle.awaitTermination()
    return handle


def stream_incremental_sync(stream: DataFrame, out_dir: str, checkpoint: str, sender=None, batch_size: int = 75,
                            resends: int = 5, **delivery_options) -> None:
    """Deliver new source rows as they arrive.

    Each micro-batch is mapped, sent, and written under its number with what came of
    every row. Rows that failed, or that the destination refused, go out again with the
    next micro-batch; at the end of the available input they are sent up to ``resends``
    times more. What still fails then waits for the next run. A micro-batch repeated
    after a restart sends the same batches under the same ids, so the destination can
    tell them. Source offsets replace the cursor, so rows with old timestamps that
    arrive late are still delivered."""
    sender = sender or X.AcceptAllSender()
    spark = stream.sparkSession
    from reachline.plans.activation import SYNC_FIELDS, sync_columns

    def send(rows: DataFrame, micro_batch: int, attempt: int) -> None:
        """Send mapped rows and store their outcomes; other rows are only stored."""
        name = f"micro_batch={micro_batch}/attempt={attempt}"
        rows = rows.withColumn("outcome", F.when(F.col("outcome") == "skipped", "skipped").otherwise("synced"))
        due = F.col("outcome") == "synced"
        X.assign_batches(rows, "record_id", batch_size, due=due, distinct=True).withColumn(
            "batch_id", F.when(due, F.shiftrightunsigned(F.xxhash64(F.lit(micro_batch), F.lit(attempt), F.col("batch_id")), 1))
        ).write.mode("overwrite").parquet(f"{out_dir}/read/{name}")
        X.send_rows(spark.read.parquet(f"{out_dir}/read/{name}"), sender, f"{out_dir}/outcomes/{name}",
                    **delivery_options).write.mode("overwrite").parquet(f"{out_dir}/rows/{name}")

    def handle(batch: DataFrame, micro_batch: int):
        rows = sync_columns(batch)
        waiting = failed_rows(spark, out_dir, micro_batch)
        if waiting is not None:
            rows = waiting[1].select(rows.columns).join(rows.select("record_id"), "record_id", "left_anti").unionByName(rows)
        send(rows, micro_batch, 0)

    _run(stream.select(*SYNC_FIELDS).writeStream.foreachBatch(handle), checkpoint)
    for _ in range(resends):
        waiting = failed_rows(spark, out_dir)
        if waiting is None or waiting[1].isEmpty():
            break
        (micro_batch, attempt), rows = waiting
        send(rows.drop("batch_id", "error"), micro_batch, attempt + 1)


def failed_rows(spark: SparkSession, out_dir: str, before: int | None = None) -> tuple[tuple[int, int], DataFrame] | None:
    """The rows that the last attempt of the newest micro-batch (before one) left
    undelivered, which include those of all earlier ones; and which attempt it was."""
    if not path_exists(spark, f"{out_dir}/rows"):
        return None
    parts = spark.read.parquet(f"{out_dir}/rows").select("micro_batch", "attempt").distinct()
    last = (parts if before is None else parts.where(F.col("micro_batch") < before)).agg(
        F.max(F.struct("micro_batch", "attempt")).alias("last")).first()["last"]
    if last is None:
        return None
    return tuple(last), spark.read.parquet(f"{out_dir}/rows/micro_batch={last[0]}/attempt={last[1]}").where("outcome = 'failed'")


def delivered_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """What came of every record so far, one row each: its first delivery, or why
    there was none."""
    first = Window.partitionBy("record_id").orderBy(F.col("outcome") == "failed", "micro_batch", "attempt")
    return spark.read.parquet(f"{out_dir}/rows").withColumn("_place", F.row_number().over(first)).where("_place = 1").select(
        "record_id", "external_id", "email", "outcome")


def stream_profile_updates(stream: DataFrame, store: str, checkpoint: str, as_of) -> None:
    """Keep profiles current: each micro-batch is merged into the profile
    store (record log plus profiles, both versioned). Only keys touched by
    records never seen before are recomputed from their full log, so a
    replayed batch changes nothing and a late, older record cannot overwrite
    a newer value."""
    from reachline.plans.profiles import merge_into_store

    def handle(batch: DataFrame, batch_id: int):
        merge_into_store(batch.sparkSession, batch, store, as_of)

    _run(stream.writeStream.foreachBatch(handle), checkpoint)


def stream_daily_traffic(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Distinct visiting sessions per UTC day, kept exactly.

    The state is a table of distinct (day, session) pairs. Each micro-batch
    adds its new pairs (a replay adds none), then rewrites the counts of the
    days it touched, so late rows of any age update the day they belong to
    and redelivered events are counted once."""

    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        pairs = batch.where(F.lower(strip("event_type")) == "page_view") \
            .select(utc_date("occurred_at").alias("day"), "session_id").distinct()
        old_pairs = read_current(spark, f"{store}/pairs")
        new_pairs = pairs if old_pairs is None else pairs.join(old_pairs, ["day", "session_id"], "left_anti")
        all_pairs = new_pairs if old_pairs is None else old_pairs.unionByName(new_pairs)
        path = write_version(all_pairs, f"{store}/pairs")
        stored_pairs = spark.read.parquet(path)
        touched = pairs.select("day").distinct()
        fresh = stored_pairs.join(touched, "day", "left_semi").groupBy("day") \
            .agg(F.count(F.lit(1)).alias("sessions"))
        old_counts = read_current(spark, f"{store}/daily")
        counts = fresh if old_counts is None else old_counts.join(touched, "day", "left_anti").unionByName(fresh)
        write_version(counts, f"{store}/daily")

    _run(stream.writeStream.foreachBatch(handle), checkpoint)


def daily_sessions_watermarked(stream: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Distinct visiting sessions per UTC day as a pure streaming aggregation
    with bounded state: (day, session) pairs are kept until the watermark
    (latest event time minus ``lateness``) passes the day, then each closed
    day is emitted once with its count (append mode).

    Rows later than ``lateness`` are dropped by the watermark, and days still
    open when the input ends are not emitted; ``stream_daily_traffic`` is the
    exact form for replays of arbitrary age."""
    visits = stream.where(F.lower(strip("event_type")) == "page_view") \
        .select("session_id", F.col("occurred_at").cast("timestamp").alias("occurred_at"))
    pairs = visits.withWatermark("occurred_at", lateness) \
        .groupBy(F.window("occurred_at", "1 day").alias("window"), "session_id").agg(F.count(F.lit(1)).alias("_n"))
    days = pairs.groupBy("window").agg(F.count(F.lit(1)).alias("sessions"))
    return days.select(F.to_date(F.col("window.start")).alias("day"), F.col("sessions").cast("bigint"))


def run_to_folder(frame: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a streaming frame to completion over the available input, appending to Parquet."""
    _run(frame.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
