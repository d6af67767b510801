"""A folder of Parquet tables, one sub-path per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachline.session import use_utc


class TableFolder:
    """Reads ``<root>/<name>.parquet`` lazily; Catalyst prunes columns and pushes filters."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self(name)


def tables(spark: SparkSession, root: str) -> TableFolder:
    return TableFolder(spark, root)
