"""Searches over texts and vectors against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachline.llm import hard_negatives, lexical_search, norm_search, queries, vectors

TERM = re.compile(lexical_search.TERM)


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled = [c for _, c in counts if c]
    n_docs, n_all = len(filled), sum(sum(c.values()) for c in filled)
    df = Counter(t for c in filled for t in c)
    want = set()
    for item in {i for i, _ in items}:
        asked = Counter(t for i, text in items if i == item for t in terms(text))
        scores = []
        for doc, c in counts:
            if c and doc is not None:
                m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_all
                scores.append((-sum(often * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                    * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, often in asked.items()), doc))
        want |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return want


def test_ranking_equals_brute_force(spark, sf0001):
    docs = [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    # Invented texts with odd shapes: null, empty, one term, no ASCII, joined by signs, equal texts, very long.
    odd = ["", None, "the", "THE the-the_the", "日本語 ïß ẞ", "a.b@c", "same words", "same words", "\x00\x7f the", "the " * 500_000]
    docs += list(enumerate(odd)) + [(None, "the the")]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    items += [(900, "same the SAME words"), (901, None), (902, "b c 日本語 ẞ"), (903, "..."), (None, "the"), (904, "the"), (904, "same")]
    as_table = lambda rows: spark.createDataFrame(rows, "id bigint, text string").withColumn("score", F.lit(1))
    want = brute_ranking(docs, items, 20)
    for portion in (lexical_search.PORTION, 200):
        found = lexical_search.rank_documents(as_table(docs), as_table(items), 20, portion).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def vector_rows(n=900, seed=0):
    """Vectors around a few centres, of very different lengths, with copies and zeros."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 10))
    v = np.round((centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 10)) * 0.3) * rng.lognormal(3, 1.5, n)[:, None])
    v[100:160] = v[50]
    v[200:205] = 0
    return [(i, int(x), [int(c) for c in row]) for i, (x, row) in enumerate(zip(rng.integers(0, 4, n), v))]


ODD_VECTORS = [(5000, 1, None), (5050, None, [1] * 10), (5100, 1, []), (None, 1, [3] * 10), (0, 1, [10 ** 6] * 10), (5150, 9, [40, -2])]


@pytest.fixture
def small_tiles(monkeypatch):
    for module, name, size in ((hard_negatives, "ANCHORS", 7), (hard_negatives, "CANDIDATES", 100), (hard_negatives, "LEAF", 3),
                               (norm_search, "QUERIES", 7), (norm_search, "BUCKET", 100)):
        monkeypatch.setattr(module, name, size)


def taking_part(rows):
    """Rows with an id and a vector, once for each id, filled up to one width."""
    kept = {}
    for i, label, v in rows:
        if i is not None and v is not None and label is not None:
            kept[i] = min(kept.get(i, (label, v)), (label, v))
    return [(i, label, np.array(v + [0] * (10 - len(v)), dtype=object)) for i, (label, v) in kept.items()]


def test_largest_products_equal_brute_force(spark, small_tiles):
    rows = [(i, 0, v) for i, _, v in vector_rows() + ODD_VECTORS]
    df = spark.createDataFrame(rows, "id bigint, length int, vector array<bigint>")
    known = taking_part(rows)
    want = {(q, rank, i, -s) for q, _, a in known if q % 5 == 0 for rank, (s, i) in enumerate(
        sorted((-int(a @ b), i) for i, _, b in known if i != q)[:4], 1)}
    found = norm_search.largest_products(df, "id % 5 = 0", 4).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_hard_negatives_equal_brute_force(spark, small_tiles):
    rows = vector_rows(seed=1) + ODD_VECTORS
    df = spark.createDataFrame(rows, "id bigint, label int, vector array<bigint>").withColumn("tile", F.lit("x"))
    known, want = taking_part(rows), set()
    for q, label, a in known:
        if q % 10 == 0:
            scores = sorted((-int(a @ b), i, other) for i, other, b in known if i != q)
            for s, p, _ in [x for x in scores if x[2] == label][:5]:
                fits = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
                want |= {(q, p, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits, 1)}
    found = hard_negatives.mine_hard_negatives(df, "id % 10 = 0").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 65, 37), (64, 0, 64)])
def test_strassen_is_exact(shape, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(2)
    for top in (300, 2 ** 28, 2 ** 40):
        a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, (shape[2], shape[1]))
        assert (hard_negatives.strassen(a, b) == a @ b.T).all()


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(vectors.whole_numbers(F.col("v")).alias("w"))
    assert [r.w for r in df.collect()] == [[128, -1], None, None, None, None, []]


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "id bigint, text string")
    assert lexical_search.rank_documents(texts, texts).count() == 0
    rows = spark.createDataFrame([], "id bigint, label int, vector array<bigint>")
    assert norm_search.largest_products(rows, "id % 2 = 0").count() == 0
    assert hard_negatives.mine_hard_negatives(rows, "id % 2 = 0").count() == 0


def test_registered_searches_over_given_tables(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").count()
    found = queries.rank_documents_for_items(spark, sf001)
    assert found.select("item_id").distinct().count() == items
    n = spark.read.parquet(f"{sf001}/embeddings.parquet").where("vec_id % 50 = 0").count()
    assert queries.find_largest_products(spark, sf001).count() == 5 * n
    assert queries.mine_vector_negatives(spark, sf001).where("2 * negative_score < positive_score").isEmpty()
