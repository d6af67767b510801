"""Vectors of whole numbers in tiles: blocks of rows that one task multiplies at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachline.llm.common import stored
from reachline.operators.common import with_position

#: The score of an empty place in a heap; scores of vectors lie above it.
NO_SCORE = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down, as 64-bit integers. Null if the
    vector is null or has a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row for each ``id`` among rows with ``id`` and ``vector``. Rows without
    either are left out; of several with one id the smallest stays. Shorter
    vectors are filled up with zeros."""
    others = [c for c in rows.columns if c not in ("id", "vector")]
    kept = rows.where("id is not null and vector is not null").groupBy("id").agg(
        F.min(F.struct(*others, "vector")).alias("row")).select("id", "row.*")
    kept = stored(kept, "vectors")
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    return kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), longest - F.size("vector"))))


def in_tiles(rows: DataFrame, order: list[Column], size: int, name: str, **facts: Column) -> DataFrame:
    """Rows in the given order, ``size`` to a tile: ``{name}`` is the tile's number
    and ``{name}_rows`` an array of its rows; ``facts`` are aggregates over them.
    Tiles are spread over enough partitions to keep all cores busy."""
    spark = rows.sparkSession
    columns = rows.columns
    tile = F.floor((F.col("position") - 1) / size).cast("int")
    tiles = stored(with_position(rows, order).groupBy(tile.alias(name)).agg(
        F.collect_list(F.struct(*columns)).alias(f"{name}_rows"), *[v.alias(k) for k, v in facts.items()]), name)
    n = tiles.count()
    return tiles.repartition(max(1, min(n, max(4 * spark.sparkContext.defaultParallelism, n // 64))))


def unpack(rows: pa.ListScalar) -> dict[str, np.ndarray]:
    """The columns of a tile's rows; ``vector`` becomes a matrix."""
    rows = rows.values
    found = {}
    for field, column in zip(rows.type, rows.flatten()):
        if field.name == "vector":
            found["vector"] = column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1 if len(column.flatten()) else 0)
        else:
            found[field.name] = column.to_numpy(zero_copy_only=False) if not pa.types.is_list(field.type) else column
    return found


def peak(a: np.ndarray) -> int:
    return max(int(a.max()), -int(a.min())) if a.size else 0


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices. Doubles hold every sum
    exactly below 2**53 and multiply faster; larger numbers stay integers."""
    if peak(a) * peak(b) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Heaps:
    """The ``k`` best (score, id) in each of ``n`` places, best first; of equal
    scores the smaller id. Offering the content of one heap to another merges them."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NO_SCORE), np.zeros((n, k), np.int64)

    def offer(self, place: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.scores[place, -1]
        place, scores, ids = place[good], scores[good], ids[good]
        if not len(place):
            return
        k, touched = self.scores.shape[1], np.unique(place)
        place = np.concatenate([place, np.repeat(touched, k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~scores, place))
        place = place[order]
        best = order[np.arange(len(place)) - np.searchsorted(place, place) < k]
        self.scores[touched], self.ids[touched] = scores[best].reshape(-1, k), ids[best].reshape(-1, k)

    def content(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, score, id) of all that is held."""
        place, at = np.nonzero(self.scores != NO_SCORE)
        return place, self.scores[place, at], self.ids[place, at]
