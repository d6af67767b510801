"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachline.session import new_work_dir

#: One or more blanks; words are what lies between them.
BLANKS = r"[ \t-\r]+"
#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time. Spark's own bound, 10,000 rows or
    64 MB, is held several times over by each task when texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start
    from the files, so losing an executor never repeats the work before."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), picked by a hash of ``key``:
    the same rows on every run and for any partitioning."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * rows / total))
