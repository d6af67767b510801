"""Cursor-based incremental reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reachline.operators.common import ts


def scan_incremental(df: DataFrame, cursor_col: str, checkpoint=None, force_full: bool = False,
                     next_col: str = "next_checkpoint") -> DataFrame:
    """Rows whose cursor is strictly after the checkpoint (all rows when there
    is none or a full refresh is forced), with the next checkpoint, the
    largest cursor read, on every row.

    The filter compares the bare column with a typed literal so Parquet and
    JDBC sources receive it as a pushed predicate; the maximum is a global
    aggregate joined back as a single broadcast row."""
    rows = df
    if checkpoint is not None and not force_full:
        rows = df.where(F.col(cursor_col) > ts(checkpoint))
    nxt = rows.agg(F.max(cursor_col).alias(next_col))
    return rows.crossJoin(F.broadcast(nxt))


def next_checkpoint(rows: DataFrame, cursor_col: str):
    """The largest cursor value among rows read (a one-row aggregate)."""
    return rows.agg(F.max(cursor_col).alias("next_checkpoint"))
