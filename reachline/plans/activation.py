"""Reverse ETL jobs: map source customers, build destination payloads, batch,
deliver, log the run and advance the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reachline.functions import accepted_key, email_norm, strip, to_double_loose
from reachline.operators import activation as X
from reachline.operators import profiles as P
from reachline.operators.common import ts
from reachline.plans.gold import AS_OF
from reachline.plans.profiles import merge_into_store
from reachline.session import local_path, new_work_dir
from reachline.sources.tables import tables
from reachline.sources.versions import read_current, read_text, write_text_atomic, write_version

SOURCE_MAPPINGS = [
    X.FieldMapping("customer_id", "external_id", "trim", is_key=True),
    X.FieldMapping("email", "email", "lower"),
    X.FieldMapping("first_name", "first_name", "trim"),
    X.FieldMapping("city", "home_city", "upper"),
    X.FieldMapping("lifetime_value", "ltv", "float"),
    X.FieldMapping("is_subscribed", "email_subscribe", "boolean"),
    X.FieldMapping("loyalty", "loyalty_tier", "none"),
]
MAPPED_FIELDS = [m.destination for m in SOURCE_MAPPINGS]


def _records(spark, root):
    return tables(spark, root)("customer_records").dropDuplicates(["record_id"])


def _mapped(spark, root):
    return X.map_fields(_records(spark, root), SOURCE_MAPPINGS, keep=["record_id"])


def map_fields(spark: SparkSession, root: str) -> DataFrame:
    """Source customers renamed and transformed by the standard mapping (key, email, name, city, value,
    subscription).
    """
    return _mapped(spark, root)


def payload_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute-update objects per mapped record; records with neither key nor email are rejected."""
    return X.payload_attributes(_mapped(spark, root), MAPPED_FIELDS)


def payload_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber objects with standard fields on top, the rest as custom attributes, phones in delivery form."""
    r = _records(spark, root)
    top = {"phone": F.col("phone"), "email": F.lower(F.col("email")), "externalId": strip("customer_id"),
           "firstName": F.col("first_name"), "lastName": F.col("last_name")}
    custom = {"home_city": F.col("city"), "ltv": F.col("lifetime_value")}
    return X.payload_subscribers(r, top, custom)


def payload_identify_track(spark: SparkSession, root: str) -> DataFrame:
    """An identify item and an 'audience_synced' track item per keyed record, NULL traits left out."""
    return X.payload_identify_track(_mapped(spark, root), MAPPED_FIELDS, event="audience_synced", emit_event=True)


def batch_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted attribute payloads grouped into request bodies of at most 75 records."""
    ok = X.payload_attributes(_mapped(spark, root), MAPPED_FIELDS).where(F.col("status") == "ok")
    return X.batch_payloads(ok, "record_id", X.BATCH_LIMITS["attributes"], wrapper="attributes")


def deliver_batches(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the attribute batches to a folder-backed destination (one
    file per batch id) at 100 batches per second, and return the outcomes."""
    batches = batch_payloads(spark, root)
    work = new_work_dir(spark, "delivery")
    outcomes = X.deliver_batches(batches, X.FolderSender(local_path(f"{work}/requests")), rate_limit=100.0,
                                 partitions=4)
    outcomes.write.parquet(f"{work}/outcomes")
    return spark.read.parquet(f"{work}/outcomes")


SYNC_CHECKPOINT = "2024-01-01 00:00:00"


def sync_rows(records: DataFrame) -> DataFrame:
    """One row per record read: identity, outcome and the attribute payload."""
    return sync_columns(records.dropDuplicates(["record_id"]))


SYNC_FIELDS = ["record_id", "customer_id", "email", "first_name", "last_name", "city", "lifetime_value", "is_subscribed",
               "updated_at"]


def sync_columns(records: DataFrame) -> DataFrame:
    """Identity, outcome and attribute payload of every row, copies included."""
    # Cleaned first, in a projection of their own, as each is used several times.
    r = records.select("record_id", accepted_key("customer_id").alias("external_id"), email_norm("email").alias("email"),
                       "first_name", "last_name", F.col("city").alias("home_city"),
                       to_double_loose(F.col("lifetime_value")).alias("ltv"),
                       F.col("is_subscribed").alias("email_subscribe"), "updated_at")
    payload = F.to_json(F.struct("external_id", "email", "first_name", "last_name", "home_city",
                                 F.when(~F.isnan("ltv"), F.col("ltv")).alias("ltv"), "email_subscribe"),
                        {"ignoreNullFields": "false"})
    skipped = F.col("external_id").isNull() & F.col("email").isNull()
    return r.select("record_id", "external_id", "email", F.when(skipped, "skipped").otherwise("synced").alias("outcome"),
                    F.when(~skipped, payload).alias("payload"), "updated_at")


def run_sync(records: DataFrame, store: str, sender, checkpoint_default=None, batch_size: int = 75,
             run_id: str = "run-1", as_of=AS_OF, delivery_options: dict | None = None) -> DataFrame:
    """One sync run: read past the stored checkpoint, build payloads, deliver
    in batches no larger than the destination limit, write the run row,
    upsert profiles and attributes from the delivered records, then move the
    checkpoint to the largest cursor read. Records whose batch failed, or that
    the destination refused in part, are marked ``failed`` and kept; the next run
    reads them again besides the changed ones. A run in which nothing was
    delivered leaves the checkpoint where it was. Returns the per-record rows
    with batch ids."""
    spark = records.sparkSession
    cp = read_text(spark, f"{store}/_CHECKPOINT") or checkpoint_default
    read = records if cp is None else records.where(F.col("updated_at") > ts(cp))
    retries = read_current(spark, f"{store}/retry")
    if retries is not None:
        read = read.unionByName(retries.join(read.select("record_id").distinct(), "record_id", "left_anti")
                                .select(records.columns))
    rows = sync_rows(read)
    synced = X.assign_batches(rows.where(F.col("outcome") == "synced"), "record_id", batch_size)
    skipped = rows.where(F.col("outcome") == "skipped").withColumn("batch_id", F.lit(None).cast("bigint"))
    run_dir = f"{store}/runs/{run_id}"
    synced.unionByName(skipped).write.mode("overwrite").parquet(f"{run_dir}/read")
    stored = spark.read.parquet(f"{run_dir}/read")
    X.send_rows(stored, sender, f"{run_dir}/outcomes", **(delivery_options or {})).write.mode("overwrite").parquet(
        f"{run_dir}/rows")
    outcomes = spark.read.parquet(f"{run_dir}/outcomes")
    counts = stored.agg(F.count(F.lit(1)).alias("rows_read"),
                        F.count(F.when(F.col("outcome") == "skipped", True)).alias("rows_skipped"),
                        F.max("updated_at").alias("max_cursor")) \
        .crossJoin(outcomes.agg(F.coalesce(F.sum("synced"), F.lit(0)).alias("rows_synced"),
                                F.coalesce(F.sum("failed"), F.lit(0)).alias("rows_failed")))
    stored = spark.read.parquet(f"{run_dir}/rows")
    c = counts.collect()[0]
    # Records read again may be older than the checkpoint; it never moves back.
    reached = max(filter(None, [str(c["max_cursor"]) if c["max_cursor"] else None, cp]), default=None)
    status = X.run_status(c["rows_read"], c["rows_synced"], c["rows_failed"])
    spark.createDataFrame([(run_id, status, c["rows_read"], c["rows_synced"], c["rows_failed"], c["rows_skipped"],
                            reached)],
                          "run_id string, status string, rows_read bigint, rows_synced bigint, rows_failed bigint, "
                          "rows_skipped bigint, new_checkpoint_value string") \
        .write.mode("overwrite").parquet(f"{run_dir}/run")
    if status == "completed":
        synced_records = read.join(stored.where(F.col("outcome") == "synced").select("record_id"), "record_id",
                                   "left_semi")
        merge_into_store(spark, synced_records, f"{store}/profiles", as_of)
        write_version(P.merge_attributes(read_current(spark, f"{store}/attributes"),
                                         P.upsert_attributes(synced_records)), f"{store}/attributes")
        failed = stored.where(F.col("outcome") == "failed").select("record_id", "payload", "error")
        write_version(read.join(failed, "record_id").select(*records.columns, "payload", "error"), f"{store}/retry")
        if reached is not None:
            write_text_atomic(spark, f"{store}/_CHECKPOINT", reached)
    return stored


def failed_delivery_replay(spark: SparkSession, root: str) -> DataFrame:
    """Two syncs in a row: the destination refuses one email domain in the first, and
    gets those records again in the second, together with newer changes. One row per
    record with its first outcome, the run that delivered it and how often it was sent."""
    store = new_work_dir(spark, "delivery_replay")
    records = tables(spark, root)("customer_records")
    first = run_sync(records.where(F.col("updated_at") <= ts("2025-01-01 00:00:00")), store,
                     X.SuppressingSender("@example.com"), SYNC_CHECKPOINT, run_id="run-1")
    second = run_sync(records, store, X.AcceptAllSender(), run_id="run-2")
    runs = first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.lit(2)))
    return runs.groupBy("record_id").agg(
        F.min_by("external_id", "run").alias("external_id"), F.min_by("email", "run").alias("email"),
        F.min_by("outcome", "run").alias("first_outcome"),
        F.min(F.when(F.col("outcome") == "synced", F.col("run"))).alias("delivered_run"),
        F.count(F.when(F.col("outcome") != "skipped", True)).cast("int").alias("attempts"))


def reverse_etl_sync(spark: SparkSession, root: str) -> DataFrame:
    """One sync run of records changed since 2024-01-01 to an attribute destination; returns the per-record
    outcomes.
    """
    store = new_work_dir(spark, "reverse_etl")
    out = run_sync(tables(spark, root)("customer_records"), store, X.AcceptAllSender(),
                   checkpoint_default=SYNC_CHECKPOINT)
    return out.select("record_id", "external_id", "outcome", "payload", "batch_id")
