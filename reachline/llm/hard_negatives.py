"""Hard negatives: rows of another label that score close to an anchor's positives.

Anchors and candidates lie in tiles sorted by label, and each pair of tiles is
multiplied by Strassen's method. Tiles that share labels give the positives, all
others the negatives, so hardly any product is formed twice. Every task keeps small
heaps of the best rows, which merge into the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.llm.common import stored
from reachline.llm.vectors import Heaps, distinct_rows, in_tiles, products, unpack

ANCHORS, CANDIDATES = 512, 2048
#: Matrices with a side up to this size are multiplied directly.
LEAF = 32
#: Candidates looked at together; the heaps they fill spare the next ones.
STEP = 512


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two int64 matrices, by seven products of their
    quarters. Odd sides are filled up with zeros. Sums wrap around at 64 bits, so the
    result is exact whenever it fits, however large the sums in between."""
    (m, k), n = a.shape, len(b)
    if min(m, k, n) <= LEAF:
        return products(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, n % 2), (0, k % 2)))
    i, j, h = (m + 1) // 2, (n + 1) // 2, (k + 1) // 2
    a11, a12, a21, a22 = a[:i, :h], a[:i, h:], a[i:, :h], a[i:, h:]
    b11, b21, b12, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def pairs_of_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, dict, np.ndarray]]:
    """(anchor tile's number, anchors, candidates, whether their labels agree)."""
    for batch in batches:
        for tile, anchors, candidates in zip(*(batch.column(c) for c in ("anchors", "anchors_rows", "candidates_rows"))):
            a, b = unpack(anchors), unpack(candidates)
            codes = np.unique(np.concatenate([a["label"], b["label"]]), return_inverse=True)[1]
            yield tile.as_py(), a, b, codes[:len(a["id"]), None] == codes[len(a["id"]):]


def fill(heaps: Heaps, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits) -> None:
    """Offer each row of scores to its slot, where ``fits(rows of scores, columns)``."""
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        row, col = np.nonzero(fits(scores[:, part], part) & (scores[:, part] >= heaps.scores[slots, -1:]))
        heaps.offer(slots[row], scores[:, part][row, col], ids[part][col])


def nearest_positives(anchors: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, Heaps]] = {}
        for tile, a, b, same in pairs_of_tiles(batches):
            heaps = found.setdefault(tile, (a["id"], Heaps(len(a["id"]), k)))[1]
            same &= a["id"][:, None] != b["id"]
            fill(heaps, np.arange(len(a["id"])), strassen(a["vector"], b["vector"]), b["id"], lambda s, part: same[:, part])
        for ids, heaps in found.values():
            place, scores, others = heaps.content()
            yield pa.RecordBatch.from_arrays([ids[place], others, scores], ["id", "positive_id", "positive_score"])

    overlap = (F.col("anchors_low") <= F.col("candidates_high")) & (F.col("candidates_low") <= F.col("anchors_high"))
    found = candidates.join(anchors, overlap).select("anchors", "anchors_rows", "candidates_rows").mapInArrow(
        search, "id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` best other rows of the same
    label: the ``negatives`` best rows of another label that score from ``low`` to
    ``high`` percent of the positive.

    ``rows`` has ``id`` (bigint), ``label`` (any type that can be sorted) and
    ``vector`` (array of bigint); ``is_anchor`` picks the anchors by these columns. Scores
    are inner products; of equal ones the smaller id comes first. Rows with a null in
    any of the columns take no part, rows that share an id count as one, and shorter
    vectors are filled up with zeros. Other columns are left out. Result:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``; empty for a table without pairs."""
    rows = distinct_rows(rows.where("label is not null").select("id", "label", "vector"))

    def tiles(df: DataFrame, size: int, name: str) -> DataFrame:
        return in_tiles(df, [F.col("label"), F.col("id")], size, name,
                        **{f"{name}_low": F.min("label"), f"{name}_high": F.max("label")})

    chosen, candidates = rows.where(is_anchor), tiles(rows, CANDIDATES, "candidates")
    near = nearest_positives(tiles(chosen, ANCHORS, "anchors"), candidates, positives).groupBy("id").agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("goals"))
    anchors = tiles(chosen.join(stored(near, "positives"), "id"), ANCHORS, "anchors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Heaps]] = {}
        for tile, a, b, same in pairs_of_tiles(batches):
            if tile not in found:
                owner = np.repeat(np.arange(len(a["id"])), a["goals"].value_lengths())
                found[tile] = (a["id"], owner, a["positives"].flatten().to_numpy(), a["goals"].flatten().to_numpy(),
                               Heaps(len(owner), negatives))
            _, owner, _, goals, heaps = found[tile]
            scores = strassen(a["vector"], b["vector"])
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            for turn in range(positives):  # Each anchor has one window at most in each turn.
                slots = np.flatnonzero(place == turn)
                # Whole scores between the two shares of the goal; none, if the goal is negative.
                least, most = (-(-goals[slots] * low // 100))[:, None], (goals[slots] * high // 100)[:, None]
                own = owner[slots]
                fill(heaps, slots, scores[own], b["id"],
                     lambda s, part: ~same[own, part] & (s >= least) & (s <= most))
        for anchor, owner, others, goals, heaps in found.values():
            slot, scores, ids = heaps.content()
            yield pa.RecordBatch.from_arrays([anchor[owner[slot]], others[slot], ids, goals[slot], scores], names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    one_label = (F.col("anchors_low") == F.col("candidates_high")) & (F.col("candidates_low") == F.col("anchors_high"))
    found = candidates.join(anchors, ~one_label).select("anchors", "anchors_rows", "candidates_rows").mapInArrow(
        search, ", ".join(f"{c} bigint" for c in names))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
