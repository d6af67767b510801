"""Copying tables into a warehouse: replace-and-count loads and typed snapshots.

A target is a folder (one sub-folder per table) or, with ``jdbc_url``, a
database reached through Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType

from reachline.session import path_exists


def _write(df: DataFrame, target: str, table: str, jdbc_url: str | None, jdbc_props: dict | None) -> DataFrame:
    spark = df.sparkSession
    if jdbc_url:
        df.write.mode("overwrite").jdbc(jdbc_url, table, properties=jdbc_props or {})
        return spark.read.jdbc(jdbc_url, table, properties=jdbc_props or {})
    path = f"{target}/{table}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_tables(frames: dict[str, DataFrame], target: str, jdbc_url: str | None = None,
                jdbc_props: dict | None = None) -> DataFrame:
    """Replace each target table with the source rows and report the rows
    loaded, counted from the target after the write."""
    counts = []
    for name, df in frames.items():
        stored = _write(df, target, name, jdbc_url, jdbc_props)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def warehouse_types(df: DataFrame) -> DataFrame:
    """The fixed type mapping: decimals widened to precision 38 with their
    scale; integers, floats, text, timestamps, dates and nested values as they are."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DecimalType):
            cols.append(F.col(f.name).cast(DecimalType(38, min(f.dataType.scale, 37))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def snapshot_tables(frames: dict[str, Callable[[], DataFrame]], target: str, max_rows: int = 0,
                    resume: bool = False) -> DataFrame:
    """Copy each table to ``target/<name>`` with the type mapping; ``max_rows``
    caps the rows of each copy when it is not 0. With ``resume``, targets that already hold rows are kept.
    A failing table is recorded as 'failed' and the others still run."""
    spark: SparkSession | None = None
    rows = []
    for name, make in frames.items():
        path = f"{target}/{name}"
        try:
            df = make()
            spark = df.sparkSession
            if resume and path_exists(spark, path) and spark.read.parquet(path).limit(1).count() > 0:
                status = "skipped"
            else:
                src = warehouse_types(df)
                if max_rows:
                    src = src.limit(max_rows)
                src.write.mode("overwrite").parquet(path)
                status = "ok"
            copied = spark.read.parquet(path).count()
        except Exception:
            status, copied = "failed", 0
        rows.append((name, copied, status))
    if spark is None:
        from pyspark.sql import SparkSession as S
        spark = S.getActiveSession()
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, status string")


def scan_warehouse(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                   columns: list[str] | None = None, properties: dict | None = None,
                   partition_column: str | None = None, lower_bound=None, upper_bound=None,
                   num_partitions: int | None = None, fetch_size: int = 10000, limit: int | None = None) -> DataFrame:
    """Read a warehouse table, or a custom query, through JDBC.

    A query goes in as a derived table; with a numeric partition column and
    bounds the read is split over ``num_partitions`` parallel range queries.
    Only the mapped ``columns`` are selected, so the database returns no
    more than the sync needs; filters on the result are pushed to it."""
    if (table is None) == (query is None):
        raise ValueError("give a table or a query")
    source = table if query is None else f"({query}) AS src"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source) \
        .option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound)) \
            .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8))
    df = reader.load()
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit else df
