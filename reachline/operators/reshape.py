"""Generic reshaping operators: projections, unions, pivots, unpivots,
frequencies, histograms, derived measures, calendars, surrogate keys and
de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reachline.operators.common import day, with_position


def project_columns(df: DataFrame, exclude=(), prefix: str = "", suffix: str = "",
                    blank_to_null: bool = False) -> DataFrame:
    """All columns except ``exclude``, in order, renamed with prefix/suffix;
    optionally text values equal to '' become NULL (spaces-only text stays)."""
    drop = set(exclude)
    cols = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        c = F.col(f.name)
        if blank_to_null and f.dataType.simpleString() == "string":
            c = F.when(c != "", c)
        cols.append(c.alias(f"{prefix}{f.name}{suffix}"))
    return df.select(*cols)


def union_tables(tables: dict[str, DataFrame], include=None, exclude=(), source_column: str = "source_table",
                 column_override: dict | None = None) -> DataFrame:
    """UNION ALL by column name over the superset of chosen columns (NULL where
    a table lacks one), tagged with the table name."""
    types = {}
    order = []
    for df in tables.values():
        for f in df.schema.fields:
            if (include is None or f.name in include) and f.name not in exclude:
                if f.name not in types:
                    order.append(f.name)
                    types[f.name] = f.dataType
    if include is not None:
        order = [c for c in include if c in types]
    types.update(column_override or {})
    parts = []
    for name, df in tables.items():
        present = set(df.columns)
        parts.append(df.select(F.lit(name).alias(source_column),
                               *[(F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
                                 for c in order]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpivot_columns(df: DataFrame, keep: list[str], remove=(), name_col: str = "field_name",
                    value_col: str = "field_value", cast_to: str = "string",
                    value_expr=None) -> DataFrame:
    """Wide rows to (name, value) rows, NULL values kept."""
    cols = [c for c in df.columns if c not in set(keep) | set(remove)]
    conv = value_expr or (lambda c, dtype: F.col(c).cast(cast_to))
    dtypes = dict(df.dtypes)
    entries = F.array(*[F.struct(F.lit(c).alias("n"), conv(c, dtypes[c]).alias("v")) for c in cols])
    return df.select(*keep, F.explode(entries).alias("_e")).select(
        *keep, F.col("_e.n").alias(name_col), F.col("_e.v").alias(value_col))


def double_text(c: str) -> Column:
    """Double as the shortest decimal text that reads back to it, always with
    a fraction and never an exponent (4.0, 384.42)."""
    col = F.col(c)
    java = col.cast("string")
    part = lambda i: F.regexp_extract(java, r"^-?(\d)\.(\d+)E(-?\d+)$", i)
    rest = F.regexp_replace(part(2), "^0$", "")
    digits, places = F.concat(part(1), rest), part(3).try_cast("int")
    size = F.length(rest)
    plain = F.concat(
        F.when(java.startswith("-"), "-").otherwise(""),
        F.when(places < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits))
        .when(size <= places, F.concat(digits, F.repeat(F.lit("0"), places - size), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), places + 1), F.lit("."),
                            F.substring(digits, places + 2, size))))
    return F.when(col.isNull(), None).when(F.isnan(col), "NaN") \
        .when(java.contains("E"), plain).otherwise(java)


def assign_surrogate_keys(df: DataFrame, columns: list[str], key_col: str = "surrogate_key",
                          null_token: str = "", sep: str = "-") -> DataFrame:
    """MD5 hex of the columns' texts joined with ``sep``, NULL as ``null_token``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in columns]
    return df.withColumn(key_col, F.md5(F.concat_ws(sep, *parts)))


def value_frequencies(df: DataFrame, column: str, where: Column | None = None,
                      max_records: int | None = None) -> DataFrame:
    """Distinct values with row counts, most frequent first (ties by value,
    NULL first), with a 1-based position."""
    src = df if where is None else df.where(where)
    counts = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("value").asc_nulls_first()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
    if max_records is not None:
        return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return with_position(counts, order)


def pivot_table(df: DataFrame, keys: list[str], column: str, values: list, agg: str = "sum",
                then=1, otherwise=0, prefix: str = "", suffix: str = "") -> DataFrame:
    """One conditional aggregate column per listed value (exact comparison)."""
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count, "avg": F.avg}[agg]
    aggs = [fn(F.when(F.col(column) == F.lit(v), F.lit(then)).otherwise(F.lit(otherwise)))
            .alias(f"{prefix}{v}{suffix}") for v in values]
    return df.groupBy(*keys).agg(*aggs)


def value_histogram(df: DataFrame, column: str, lo: float, hi: float, buckets: int,
                    bucket_col: str = "bucket") -> DataFrame:
    """Row counts in equal-width bands: 0 below ``lo``, ``buckets + 1`` at or
    above ``hi``, NULL values in bucket NULL."""
    b = F.width_bucket(F.col(column).cast("double"), F.lit(float(lo)), F.lit(float(hi)), F.lit(buckets))
    return df.groupBy(b.alias(bucket_col)).agg(F.count(F.lit(1)).alias("rows"))


def derived_measures(df: DataFrame, keys: list[str], sums: dict[str, Column] = None,
                     ratios: dict[str, tuple[Column, Column]] = None) -> DataFrame:
    """Grouped additive measures (NULL counted as 0) and ratios of sums
    (NULL when the denominator is 0 or NULL)."""
    sums = sums or {}
    ratios = ratios or {}
    aggs = [F.sum(e).alias(n) for n, e in sums.items()]
    aggs += [F.sum(num).alias(f"_num_{n}") for n, (num, _) in ratios.items()]
    aggs += [F.sum(den).alias(f"_den_{n}") for n, (_, den) in ratios.items()]
    out = df.groupBy(*keys).agg(*aggs)
    for n in ratios:
        den = F.col(f"_den_{n}")
        out = out.withColumn(n, F.when(den != 0, F.col(f"_num_{n}").cast("double") / den.cast("double")))
    return out.drop(*[f"_num_{n}" for n in ratios], *[f"_den_{n}" for n in ratios])


def safe_add(*cols: Column) -> Column:
    out = None
    for c in cols:
        v = F.coalesce(c, F.lit(0))
        out = v if out is None else out + v
    return out


def calendar_spine(spark, start, end, datepart: str = "day", name: str = "day") -> DataFrame:
    """One row per period in [start, end) from an integer series."""
    s, e = day(start), day(end)
    if datepart == "day":
        n = F.datediff(e, s)
        return spark.range(1).select(F.explode(F.sequence(F.lit(0), n - 1)).alias("i")) \
            .select(F.date_add(s, F.col("i").cast("int")).alias(name))
    if datepart == "month":
        n = F.months_between(e, s).cast("int")
        return spark.range(1).select(F.explode(F.sequence(F.lit(0), n - 1)).alias("i")) \
            .select(F.add_months(s, F.col("i").cast("int")).alias(name))
    raise ValueError(f"unsupported datepart {datepart!r}")


def calendar_per_key(keys: DataFrame, start, end, name: str = "day") -> DataFrame:
    """One row per key and day in [start, end): each key row generates its own
    days (no join), so a fact table's gaps can be filled per key."""
    s, e = day(start), day(end)
    return keys.select(*keys.columns, F.explode(F.sequence(s, F.date_sub(e, 1))).alias(name)) \
        .where(F.col(name) < e)


def fill_calendar(spine: DataFrame, facts: DataFrame, on: str, fill: dict) -> DataFrame:
    """Left-join daily facts onto a calendar and fill missing measures."""
    out = spine.join(facts, on, "left")
    for c, v in fill.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """The first row per key by an explicit order; NULL keys form their own group."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
