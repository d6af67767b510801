"""Versioned tables on plain files: each write goes to a new folder, then a
small pointer file is swapped to name it. Readers follow the pointer, so a
table being read is never overwritten, and a failed write leaves the pointer
on the previous version."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: write a temporary sibling, then rename it over
    the target in one step (readers see the old or the new text, never none)."""
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    target, fs = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within one filesystem."""
    old, fs = _fs(spark, source)
    if not fs.rename(old, _fs(spark, target)[0]):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    target, fs = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the table's current version, or None when it has none."""
    name = read_text(spark, f"{base}/{POINTER}")
    return f"{base}/{name.strip()}" if name else None


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    path = current_version(spark, base)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base`` and point to it."""
    spark = df.sparkSession
    name = f"v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    path = f"{base}/{name}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    write_text_atomic(spark, f"{base}/{POINTER}", name)
    return path
