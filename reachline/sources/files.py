"""File sinks: CSV exports and table copies."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start
    from the files, so losing an executor never repeats the work before."""
    from reachline.session import new_work_dir
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a folder of CSV files (quoted text, doubled quotes, NULL as empty).

    Every partition is written by its own task as a numbered part with its own
    header; the parts of sorted rows follow each other by name."""
    (df.write.mode("overwrite")
     .option("header", str(header).lower())
     .option("quoteAll", "true").option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .csv(path))
    return path


def export_manifest(spark: SparkSession, path: str, rows: int, fields: list[str]) -> None:
    """Record what a CSV export holds: row count, field list and its parts in order."""
    from reachline.sources.versions import write_text_atomic
    import json
    parts = sorted(f.rsplit("/", 1)[-1] for f in spark.read.text(path).inputFiles())
    write_text_atomic(spark, f"{path}/_EXPORT.json", json.dumps({"rows": rows, "fields": fields, "parts": parts}))


def export_csv(df: DataFrame, path: str) -> str:
    """Write one CSV file ``<path>/export.csv`` with a header, and a manifest of its rows.

    The rows are computed and written by many tasks first. Then a single task joins the
    finished parts line by line, in their order, which takes no more memory for a larger
    export."""
    from reachline.sources.versions import move_file, write_text_atomic
    spark = df.sparkSession
    write_csv(df, f"{path}/parts", header=False)
    parts = spark.read.text(f"{path}/parts")
    lines = spark.createDataFrame([(",".join('"' + c.replace('"', '""') + '"' for c in df.columns),)], "value string")
    for part in sorted(parts.inputFiles()):
        lines = lines.unionAll(spark.read.text(part, lineSep="\n"))
    lines.coalesce(1).write.text(f"{path}/joined", lineSep="\n")
    (written,) = spark.read.text(f"{path}/joined").inputFiles()
    move_file(spark, written, f"{path}/export.csv")
    rows = spark.read.schema(df.schema).option("multiLine", "true").option("escape", '"').csv(f"{path}/parts").count()
    write_text_atomic(spark, f"{path}/_EXPORT.json", json.dumps({"rows": rows, "fields": df.columns, "file": "export.csv"}))
    return f"{path}/export.csv"


def scan_snapshot(spark: SparkSession, path: str, ts_cols=(), bool_cols=(), fmt: str | None = None,
                  schema=None) -> DataFrame:
    """Read a Parquet or CSV snapshot with timestamps as UTC and booleans parsed.

    CSV is read with a declared schema when given, else as all-text (no
    inference pass over the data). Text timestamps that do not parse become
    NULL; true/1/t/yes and false/0/f/no in any case become booleans, anything
    else NULL."""
    from reachline.functions import parse_bool
    from reachline.session import use_utc
    use_utc(spark)
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        reader = spark.read.option("header", "true")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "false")
        df = reader.csv(path)
    else:
        df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in ts_cols and types[c] == "string":
            cols.append(F.try_to_timestamp(F.trim(F.col(c))).alias(c))
        elif c in ts_cols and types[c] == "timestamp_ntz":
            cols.append(F.to_utc_timestamp(F.col(c), "UTC").alias(c))
        elif c in bool_cols and types[c] != "boolean":
            cols.append(parse_bool(F.col(c), ("true", "1", "t", "yes"), ("false", "0", "f", "no")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def export_leads_csv(leads: DataFrame, path: str) -> str:
    """Seven lead columns, newest first, as quoted CSV."""
    cols = ["id", "email", "full_name", "company", "use_case", "source", "created_at"]
    return write_csv(leads.select(*cols).orderBy(F.col("created_at").desc(), F.col("id").asc()), path)
