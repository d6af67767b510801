"""Near duplicates by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most ``r`` bits share a value within half of
``r`` bits of either. So every different fingerprint sends out all values in
that ball, and fingerprints that meet on a value are linked. A ball is small (65
values for ``r`` = 2), and so is the number of fingerprints that can meet on one
value, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachline.llm.common import stored
from reachline.operators.graph import connected_components

#: Hashes unpacked to bits at a time, so a text of any length needs little memory.
CHUNK = 1 << 15


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, letters A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    view = memoryview(joined)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    size = min(shingle, len(words))
    n = len(words) - size + 1
    firsts = starts[:n].tolist()
    lasts = (starts[size - 1:] + lengths[size - 1:]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], 42) for a, b in zip(firsts, lasts)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        part = hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text as a bigint. A text with fewer words than a shingle is
    one shingle; without words, or null, the fingerprint is zero."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(bytes(t or b""), shingle) for t in batch], dtype="int64")

    return hashed(text.cast("binary"))


def flips(bits: int) -> list[int]:
    """Signed masks with at most ``bits`` of 64 bits set, by bits set."""
    masks = [sum(1 << i for i in c) for k in range(bits + 1) for c in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between the ids of fingerprints that differ in at most
    ``distance`` bits. ``prints`` has one row (``fingerprint``, ``id``) for each
    different fingerprint. On each value where several meet, all are linked to
    one of them, which joins the same groups as linking every pair."""
    near, far = distance // 2, distance - distance // 2
    masks = F.array(*[F.lit(m).cast("bigint") for m in flips(far)])
    sent = prints.select("fingerprint", "id", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "fingerprint", "id")
    inner = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= near
    hub = F.min(F.when(inner, F.struct("id", "fingerprint"))).over(Window.partitionBy("value"))
    met = sent.withColumn("hub", hub)
    return met.where((F.col("hub.id") != F.col("id"))
                     & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))) <= distance)
                     ).select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ in
    at most ``distance`` bits.

    Repeated rows give repeated rows. Rows that share an id but not their text are
    grouped by their texts, like any others. A row whose id is null takes part in no link; its component is the
    smallest id with the same fingerprint, or null.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    return with_components(prints, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def with_components(prints: DataFrame, distance: int) -> DataFrame:
    """Rows of (``doc_id``, ``fingerprint``) with their ``component_id``."""
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-first")
    groups = connected_components(fingerprint_links(first.where("id is not null"), distance))
    groups = first.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents that remain when each group of near duplicates keeps the one
    with the smallest ``doc_id``, with all their columns. Repeated rows are kept
    once, as are different texts of a group that share that id; rows whose id is null stay."""
    prints = stored(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    grouped = with_components(prints, distance)
    kept = grouped.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("kept"))
    dropped = grouped.join(kept, "component_id").where(F.struct("doc_id", "text_key") != F.col("kept")).select(
        "doc_id", "text_key").distinct()
    same = (F.col("docs.doc_id") == F.col("dropped.doc_id")) & (F.xxhash64("docs.text") == F.col("dropped.text_key"))
    return docs.alias("docs").join(dropped.alias("dropped"), same, "left_anti").dropDuplicates(["doc_id", "text"])
