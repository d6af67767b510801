"""Streaming jobs run to completion over the current source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reachline.plans.gold import AS_OF
from reachline.session import new_work_dir
from reachline.sources.tables import tables
from reachline.sources.versions import read_current
from reachline.streaming import jobs as S


def stream_incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """Deliver all source records as a stream; return the delivered rows."""
    t = tables(spark, root)
    work = new_work_dir(spark, "stream_sync")
    S.stream_incremental_sync(S.file_stream(spark, t.path("customer_records")), f"{work}/out", f"{work}/checkpoint")
    return S.delivered_rows(spark, f"{work}/out")


def stream_profile_updates(spark: SparkSession, root: str) -> DataFrame:
    """Keep profiles current from a record stream; return the final profiles."""
    t = tables(spark, root)
    work = new_work_dir(spark, "stream_profiles")
    S.stream_profile_updates(S.file_stream(spark, t.path("customer_records")), f"{work}/store",
                             f"{work}/checkpoint", AS_OF)
    return read_current(spark, f"{work}/store/profiles")


def stream_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visiting sessions per day from the event stream."""
    t = tables(spark, root)
    work = new_work_dir(spark, "stream_traffic")
    S.stream_daily_traffic(S.file_stream(spark, t.path("web_events")), f"{work}/store", f"{work}/checkpoint")
    return read_current(spark, f"{work}/store/daily").select("day", F.col("sessions").cast("bigint"))
