"""Exact search for the largest inner products, by buckets of vectors of like length.

A product is the lengths of both vectors times their cosine. So a query that already
knows ``k`` products needs from a bucket only vectors above a local cosine: its
k-th product over both lengths. If that is above 1 the bucket is passed over. If it
is high, few vectors point near enough: those whose strongest coordinates lie in
a narrow range are looked up (coordinate pruning). Otherwise the bucket is read from
its longest vector down to the shortest that can still win (length pruning). Whatever
is left is verified by its whole product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.llm.common import stored
from reachline.llm.vectors import NO_SCORE, Heaps, distinct_rows, in_tiles, products, unpack

QUERIES, BUCKET = 512, 2048
#: Coordinates checked for each query: its strongest ones.
FOCUS = 3
#: Coordinate pruning must leave less than this share of a bucket to be chosen.
FEW = 1 / 16
#: Bounds in doubles are relaxed by this much, far above their rounding.
SLACK = 1e-9


class Bucket:
    """Vectors sorted from long to short, with each coordinate of their directions
    in sorted order once it is asked for."""

    def __init__(self, rows: dict):
        order = np.argsort(-rows["length"], kind="stable")
        self.ids, self.vectors, self.lengths = rows["id"][order], rows["vector"][order], rows["length"][order]
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        if f not in self.sorted:
            order = np.argsort(self.directions[:, f])
            self.sorted[f] = order, self.directions[order, f]
        return self.sorted[f]

    def offer(self, queries: dict, heaps: Heaps) -> None:
        """Offer to each query's heap all vectors of this bucket that can enter it."""
        goal = np.maximum(heaps.scores[:, -1], queries["least"]).astype(np.float64)
        reach = queries["length"] * self.lengths[0]
        alive = np.flatnonzero((goal <= reach * (1 + SLACK)) | (goal <= 0))
        cosine = np.clip(np.where(reach > 0, goal / np.maximum(reach, 1e-300), -1) - SLACK, -1, 1)
        by_length = []
        for q in alive:
            near = self.near(queries["vector"][q] / max(queries["length"][q], 1e-300), cosine[q]) if cosine[q] > 0 else None
            if near is None:
                by_length.append(q)
            else:
                near = near[self.ids[near] != queries["id"][q]]
                heaps.offer(np.full(len(near), q), products(queries["vector"][q:q + 1], self.vectors[near])[0], self.ids[near])
        if by_length:
            q = np.array(by_length)
            shortest = np.where(goal[q] > 0, goal[q] / np.maximum(queries["length"][q], 1e-300), 0) * (1 - SLACK)
            n = np.searchsorted(-self.lengths, -shortest.min(), side="right")
            scores = products(queries["vector"][q], self.vectors[:n])
            row, col = np.nonzero((scores >= np.maximum(heaps.scores[q, -1], queries["least"][q])[:, None])
                                  & (queries["id"][q][:, None] != self.ids[:n]))
            heaps.offer(q[row], scores[row, col], self.ids[col])

    def near(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """Places of the vectors whose strongest coordinates allow the cosine with a
        direction; None if the first coordinate leaves too many."""
        angle, first, left = np.arccos(cosine), True, None
        for f in np.argsort(-np.abs(direction))[:FOCUS]:
            own = np.arccos(np.clip(direction[f], -1, 1))
            low = np.cos(min(np.pi, own + angle)) - SLACK
            high = np.cos(max(0.0, own - angle)) + SLACK
            if first:
                order, values = self.coordinate(int(f))
                a, b = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
                if b - a > FEW * len(order):
                    return None
                left, first = order[a:b], False
            else:
                values = self.directions[left, f]
                left = left[(values >= low) & (values <= high)]
        return left


def search(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """The ``k`` best products of each query with the vectors of the buckets, as far as
    they reach its ``least``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, Heaps]] = {}
        for batch in batches:
            for tile, asked, rows in zip(*(batch.column(c) for c in ("queries", "queries_rows", "buckets_rows"))):
                asked = unpack(asked)
                heaps = found.setdefault(tile.as_py(), (asked["id"], Heaps(len(asked["id"]), k)))[1]
                Bucket(unpack(rows)).offer(asked, heaps)
        for ids, heaps in found.values():
            place, scores, others = heaps.content()
            yield pa.RecordBatch.from_arrays([ids[place], others, scores], ["query_id", "id", "score"])

    return buckets.join(queries).select("queries", "queries_rows", "buckets_rows").mapInArrow(
        scan, "query_id bigint, id bigint, score bigint")


def largest_products(rows: DataFrame, is_query: Column | str, k: int = 5) -> DataFrame:
    """For each query the ``k`` other rows with the largest inner product, exactly.

    ``rows`` has ``id`` (bigint) and ``vector`` (array of bigint); ``is_query`` picks the
    queries by these columns. Of equal products the smaller id comes first. Rows with a
    null id or vector take no part, rows that share an id count as one, and shorter
    vectors are filled up with zeros. Other columns are left out. Result: ``query_id``, ``rank`` (from
    1), ``id`` and ``score``, fewer than ``k`` rows only where there are fewer others.

    The longest vectors are searched first. What a query finds there is its threshold
    for all other buckets, and each task raises it by what it finds."""
    rows = distinct_rows(rows.select("id", "vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = rows.withColumn("length", F.sqrt(square))
    buckets = in_tiles(rows, [F.desc("length"), F.col("id")], BUCKET, "buckets")
    asked = rows.where(is_query)
    queries = in_tiles(asked.withColumn("least", F.lit(NO_SCORE)), [F.col("id")], QUERIES, "queries")
    longest = stored(search(queries, buckets.where("buckets = 0"), k), "longest")
    least = longest.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    queries = in_tiles(asked.join(least, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", "length", F.coalesce("least", F.lit(NO_SCORE)).alias("least")), [F.col("id")], QUERIES, "queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return longest.unionAll(search(queries, buckets.where("buckets > 0"), k)).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
