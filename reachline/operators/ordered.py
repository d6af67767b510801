"""Per-key ordered computations that stay balanced when one key holds a
large share of the rows.

A window partitioned by key puts all rows of a key in one task. Here rows
are range-partitioned on (key, order) instead, so a hot key is spread over
many partitions; each partition works on its own sorted chunk, and the few
facts that cross partition boundaries (the first and last row of each
partition, one pair per partition) are read on the driver, stitched in key
order and broadcast back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _range_sorted(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on (keys, order), tagged with their
    partition, and checkpointed: the range bounds come from a sample whose
    seed changes from job to job, so the partitioning is fixed once in the
    shared checkpoint folder before boundary rows are read from it."""
    from reachline.session import shared_dir
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = keys + order
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols) \
        .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def _boundaries(ranked: DataFrame, keys: list[str], order: list[str], values: list[str]) -> dict:
    """First and last row (keys and values) of every non-empty partition."""
    sort_key = F.struct(*[F.col(c) for c in keys + order])
    payload = F.struct(*[F.col(c) for c in keys + values])
    rows = ranked.groupBy("_part").agg(F.min_by(payload, sort_key).alias("first"),
                                       F.max_by(payload, sort_key).alias("last")).collect()
    return {r["_part"]: (r["first"], r["last"]) for r in rows}


def with_neighbors(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``_has_prev``/``_has_next`` and ``_prev_<v>``/``_next_<v>`` for each
    value column: the neighbouring row's value within the same key in
    ``order`` (which must be a total order within the key)."""
    spark = df.sparkSession
    ranked = _range_sorted(df, keys, order, partitions)
    bounds = _boundaries(ranked, keys, order, values)
    parts = sorted(bounds)
    links = []
    for i, p in enumerate(parts):
        prev_last = bounds[parts[i - 1]][1] if i > 0 else None
        next_first = bounds[parts[i + 1]][0] if i + 1 < len(parts) else None
        links.append((p,
                      [prev_last[k] for k in keys] if prev_last else None,
                      [prev_last[v] for v in values] if prev_last else None,
                      [next_first[k] for k in keys] if next_first else None,
                      [next_first[v] for v in values] if next_first else None))
    schema = ranked.select(*keys, *values).schema
    key_t = ", ".join(f"`{k}`: {schema[k].dataType.simpleString()}" for k in keys)
    val_t = ", ".join(f"`{v}`: {schema[v].dataType.simpleString()}" for v in values)
    table = spark.createDataFrame(
        [(p, tuple(pk) if pk else None, tuple(pv) if pv else None, tuple(nk) if nk else None,
          tuple(nv) if nv else None) for p, pk, pv, nk, nv in links],
        f"_part int, _pk struct<{key_t}>, _pv struct<{val_t}>, _nk struct<{key_t}>, _nv struct<{val_t}>")
    w = Window.partitionBy("_part", *keys).orderBy(*order)
    w_all = Window.partitionBy("_part", *keys)
    out = ranked.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(w_all))
    out = out.join(F.broadcast(table), "_part", "left")
    same_prev = F.coalesce(F.struct(*[F.col(k) for k in keys]) == F.col("_pk"), F.lit(False))
    same_next = F.coalesce(F.struct(*[F.col(k) for k in keys]) == F.col("_nk"), F.lit(False))
    first_in_chunk = F.col("_rn") == 1
    last_in_chunk = F.col("_rn") == F.col("_cnt")
    cols = [F.when(first_in_chunk, same_prev).otherwise(F.lit(True)).alias("_has_prev"),
            F.when(last_in_chunk, same_next).otherwise(F.lit(True)).alias("_has_next")]
    for v in values:
        cols.append(F.when(first_in_chunk, F.when(same_prev, F.col(f"_pv.`{v}`")))
                    .otherwise(F.lag(v).over(w)).alias(f"_prev_{v}"))
        cols.append(F.when(last_in_chunk, F.when(same_next, F.col(f"_nv.`{v}`")))
                    .otherwise(F.lead(v).over(w)).alias(f"_next_{v}"))
    keep = [c for c in df.columns]
    return out.select(*keep, "_part", *cols)


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: Column, name: str) -> DataFrame:
    """Cumulative count, within each key in ``order``, of rows where ``flag``
    is true; expects the ``_part`` column of a range-partitioned sort."""
    spark = df.sparkSession
    flagged = df.withColumn("_f", F.when(flag, 1).otherwise(0))
    sort_key = F.struct(*[F.col(c) for c in keys + order])
    key_struct = F.struct(*[F.col(k) for k in keys])
    chunks = flagged.groupBy("_part", *keys).agg(F.sum("_f").alias("_s"), F.min(sort_key).alias("_o"))
    per_part = chunks.groupBy("_part").agg(
        F.min_by(F.struct(key_struct.alias("k"), F.col("_s").alias("s")), F.col("_o")).alias("first"),
        F.max_by(F.struct(key_struct.alias("k"), F.col("_s").alias("s")), F.col("_o")).alias("last"),
        F.count(F.lit(1)).alias("chunks")).collect()
    offsets = []
    carry_key, carry = None, 0
    for r in sorted(per_part, key=lambda x: x["_part"]):
        first_key, last_key = tuple(r["first"]["k"]), tuple(r["last"]["k"])
        offset = carry if carry_key == first_key else 0
        offsets.append((r["_part"], first_key, offset))
        if r["chunks"] == 1:
            carry_key, carry = first_key, offset + r["first"]["s"]
        else:
            carry_key, carry = last_key, r["last"]["s"]
    schema = df.select(*keys).schema
    key_t = ", ".join(f"`{k}`: {schema[k].dataType.simpleString()}" for k in keys)
    table = spark.createDataFrame(offsets, f"_part int, _fk struct<{key_t}>, _offset bigint")
    w = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = flagged.join(F.broadcast(table), "_part", "left")
    base = F.when(F.coalesce(key_struct == F.col("_fk"), F.lit(False)), F.col("_offset")).otherwise(F.lit(0))
    return out.withColumn(name, base + F.sum("_f").over(w)).drop("_f", "_fk", "_offset")
