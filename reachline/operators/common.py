"""Small helpers shared by operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

# Largest side, by the optimizer's size estimate, that an operator broadcasts
# on its own initiative. Larger sides are left to a shuffled join.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate for a plan (file sizes for scans); no job is run."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return 1 << 62


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is under the limit."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def ts(value) -> Column:
    """A timestamp literal from a datetime or ISO text (UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def day(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.to_date(F.lit(str(value)[:10]))


def latest(value: Column, *order: Column) -> Column:
    """Value from the row with the greatest ``order`` (a tuple compared left to right).

    Rows whose first order column is NULL are ignored."""
    key = order[0] if len(order) == 1 else F.when(order[0].isNotNull(), F.struct(*order))
    return F.max_by(value, key)


def earliest(value: Column, *order: Column) -> Column:
    key = order[0] if len(order) == 1 else F.when(order[0].isNotNull(), F.struct(*order))
    return F.min_by(value, key)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based place of every row in a total order, computed without moving
    all rows to one task.

    The rows are range-partitioned and sorted once, into the shared checkpoint
    folder: a second sort would cut the ranges elsewhere. The row count of each
    sorted partition (one number per partition, the only thing the driver sees)
    gives the partition's starting offset, which is broadcast back."""
    from reachline.session import shared_dir
    spark = df.sparkSession
    shared_dir(spark)
    ranked = df.orderBy(*order).withColumn("_part", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    sizes = sorted((r["_part"], r["_n"], r["_first"]) for r in ranked.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).collect())
    offsets, total = [], 0
    for part, n, first in sizes:
        offsets.append((part, first, total))
        total += n
    table = spark.createDataFrame(offsets, "_part int, _first bigint, _offset bigint")
    out = ranked.join(F.broadcast(table), "_part")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return out.withColumn(name, pos).drop("_part", "_mid", "_first", "_offset")
