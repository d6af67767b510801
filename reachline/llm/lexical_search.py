"""Ranked search of all documents for a set of items, without an index.

The items' terms form one Aho-Corasick automaton, which counts them in a single
run over each text. Every term stands between guards, so it is found only as a whole
term. The terms found lead to the items that hold them, which are scored at once.
Texts are read twice: for the counts behind the weights, then for the scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.llm.common import stored
from reachline.llm.vectors import Heaps

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: UTF-8 bytes of a text with A-Z in lower case and a blank for all that is in no term.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Item terms, repeats included, that are searched at a time: what one broadcast holds.
PORTION = 500_000
#: Hits of a task that wait to be merged into the items' best.
WAITING = 1 << 18

Lists = tuple[np.ndarray, np.ndarray, np.ndarray]  # Of term t: starts[t] to starts[t + 1] of its items and their counts.


def terms(text: Column) -> Column:
    """The terms of a text in order, A-Z in lower case; none for null."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.regexp_extract_all(F.translate(text, letters, letters.lower()), F.lit(TERM), F.lit(0)), F.array())


def automaton(found: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms in folded texts and gives their places in the list."""
    words = ahocorasick.Automaton()
    for i, term in enumerate(found):
        words.add_word(f" {term} ".encode().decode("latin-1"), i)
    if found:
        words.make_automaton()
    return words


def term_counts(text: str | None, words: ahocorasick.Automaton) -> tuple[int, np.ndarray, np.ndarray]:
    """(all terms in a text, those of the automaton, how often each occurs)."""
    runs = (text or "").encode().translate(FOLD).split()
    if not runs or not len(words):
        return len(runs), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # One character for each byte; neighbouring terms share the blank between them.
    hits = Counter(map(itemgetter(1), words.iter((b" " + b" ".join(runs) + b" ").decode("latin-1"))))
    return len(runs), np.fromiter(hits, np.int64, len(hits)), np.fromiter(hits.values(), np.int64, len(hits))


def corpus_counts(docs: DataFrame, words, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents holding each item term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_all = np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                n, found, _ = term_counts(text.as_py(), words.value)
                n_docs, n_all = n_docs + (n > 0), n_all + n
                held[found] += 1
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([np.concatenate([[-2, -1], at]), np.concatenate([[n_docs, n_all], held[at]])],
                                         ["term", "n"])

    total = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
    counts = np.zeros(n_terms + 2, np.int64)
    for term, n in total:
        counts[term] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def best_documents(docs: DataFrame, words, lists, weights, size: tuple[int, int], n_items: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item within each task."""
    n_docs, n_all = size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, held = Heaps(n_items, k), [], 0
        starts, items, often = lists.value
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                n, found, tf = term_counts(text.as_py(), words.value)
                if not len(found):
                    continue
                m = 75 + 25 * n * n_docs // n_all
                value = weights.value[found] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                lengths = starts[found + 1] - starts[found]
                # Places of all items of the found terms, one list after the other.
                at = np.repeat(starts[found] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                scores = np.zeros(n_items, np.int64)
                np.add.at(scores, items[at], often[at] * np.repeat(value, lengths))
                hit = np.flatnonzero((scores > 0) & (scores >= best.scores[:, -1]))
                waiting.append((hit, scores[hit], np.full(len(hit), doc)))
                held += len(hit)
                if held > WAITING:
                    best.offer(*map(np.concatenate, zip(*waiting)))
                    waiting, held = [], 0
        if waiting:
            best.offer(*map(np.concatenate, zip(*waiting)))
        yield pa.RecordBatch.from_arrays([*best.content()], ["item", "score", "doc_id"])

    return docs.where("id is not null").mapInArrow(score, "item bigint, score bigint, doc_id bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, portion: int = PORTION) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    ``docs`` and ``items`` have ``id`` (bigint) and ``text``; other columns are left out. A term
    weighs more the fewer documents hold it, and repeats in a document add less and
    less, the less the longer the document is. Equal scores are ordered by document
    id, and only scores above 0 count. All rows of one item id form one item. Null and empty
    texts have no terms. Documents without an id count in the weights only; each of several
    with one id is ranked. Result: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Items are searched in portions of about ``portion`` terms (at least one item), so
    that the automaton fits every task, however many items there are."""
    spark = docs.sparkSession
    docs = docs.select("id", "text")
    held = stored(items.select(F.col("id").alias("item_id"), F.explode(terms(F.col("text"))).alias("term")).groupBy(
        "item_id", "term").agg(F.count("*").alias("often")), "item-terms")
    parts = -(-held.count() // portion)
    found = []
    for part in range(parts):
        # Bounded by the portion: the items of one part of the hash range.
        rows = held.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "term").collect()
        names = sorted({r.item_id for r in rows}, key=lambda i: (i is not None, i))
        vocabulary = sorted({r.term for r in rows})
        place, item = {t: i for i, t in enumerate(vocabulary)}, {t: i for i, t in enumerate(names)}
        by_term = sorted((place[r.term], item[r.item_id], r.often) for r in rows)
        columns = np.array(by_term, np.int64).reshape(-1, 3)
        lists = np.searchsorted(columns[:, 0], np.arange(len(vocabulary) + 1)), columns[:, 1].copy(), columns[:, 2].copy()
        words = spark.sparkContext.broadcast(automaton(vocabulary))
        n_docs, n_all, held_by = corpus_counts(docs, words, len(vocabulary))
        if not n_all:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held_by], np.int64)
        best = best_documents(docs, words, spark.sparkContext.broadcast(lists), spark.sparkContext.broadcast(weights),
                              (n_docs, n_all), len(names), k)
        ids = spark.createDataFrame(list(enumerate(names)), "item bigint, item_id bigint")
        found.append(best.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionAll(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
