"""Masking people's names in free text, also those of people nobody has on file.

Texts that mention known customers show where names stand. From them a tagger learns the
words and shapes around a name and, as names have several words, whether one goes on. It
learns nothing about the names themselves: they look like any unknown word to it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachline.operators.common import broadcast_if_small
from reachline.operators.customers import EMAIL_PATTERN, EMAIL_TOKEN, PERSON_TOKEN
from reachline.sources.versions import read_text, write_text_atomic

#: Texts with a known name that the tagger is fitted on, about, at most, and words of each.
SAMPLE, FIT_WORDS = 4000, 120
#: A word is ordinary if this many of these texts hold it outside names.
ORDINARY_TEXTS = 3
#: How often an ordinary word is taken for an unknown one while learning, and a name written small.
HIDDEN, LOWERED = 0.3, 0.2
ROUNDS = 200
WORD = re.compile(r"<[A-Z_]+>|[^\W\d_](?:[^\W\d_]|['’-])*|\S")
UNKNOWN, EDGE = "?", "#"


def shape(word: str) -> str:
    if not word[0].isalpha():
        return "sign"
    return "small" if word.islower() else "capitals" if len(word) > 1 and word.isupper() else "title"


@dataclass
class NameTagger:
    """Weights of features, by name, and the ordinary words."""

    weights: dict[str, float]
    ordinary: frozenset[str]

    def known(self, word: str) -> str:
        low = word.lower()
        return low if low in self.ordinary or not word[0].isalpha() else UNKNOWN

    def tag(self, words: list[str], given: frozenset[str] = frozenset()) -> list[bool]:
        """Whether each word belongs to a name; ``given`` words always do."""
        seen, tags, before = [EDGE, *map(self.known, words), EDGE], [], False
        for i, word in enumerate(words):
            if word.lower() in given:
                before = True
            elif not word[0].isalpha():
                before = False
            else:
                before = sum(self.weights.get(f, 0.0) for f in features(seen, i, shape(word), before)) > 0
            tags.append(before)
        return tags

    def mask(self, text: str, given: frozenset[str] = frozenset()) -> tuple[str, int]:
        """The text with each name, of one word or several, replaced; and their number."""
        found = list(WORD.finditer(text))
        tags, out, end, masked = self.tag([m[0] for m in found], given), [], 0, 0
        for i, (m, inside) in enumerate(zip(found, tags)):
            if inside:
                if i and tags[i - 1] and not text[found[i - 1].end():m.start()].strip():
                    end = m.end()
                    continue
                out += [text[end:m.start()], PERSON_TOKEN]
                end, masked = m.end(), masked + 1
        return "".join([*out, text[end:]]), masked

    def save(self, spark: SparkSession, path: str) -> None:
        write_text_atomic(spark, path, json.dumps({"weights": self.weights, "ordinary": sorted(self.ordinary)}))


def load_tagger(spark: SparkSession, path: str) -> NameTagger:
    """A tagger saved before, to mask new texts without learning again."""
    held = json.loads(read_text(spark, path))
    return NameTagger(held["weights"], frozenset(held["ordinary"]))


def features(seen: list[str], i: int, form: str, before: bool) -> list[str]:
    """What speaks for or against a name at a word: itself, if ordinary, its shape, its
    neighbours, and whether the word before belongs to a name. ``seen`` has an edge in front."""
    return ["bias", f"word {seen[i + 1]}", f"shape {form}", f"inside {before}", f"inside {before} {form}",
            f"last {seen[i]} {before}", f"next {seen[i + 2]}"]


def fit_tagger(texts: list[tuple[str, frozenset[str]]], seed: int = 7) -> NameTagger:
    """Fit on texts with the (lower-case) words of the known names in each, by logistic regression."""
    rng = np.random.default_rng(seed)
    split = [([m[0] for m in WORD.finditer(t)][:FIT_WORDS], names) for t, names in texts]
    ordinary = Counter(w for words, names in split for w in {w.lower() for w in words if w[0].isalpha()} - names)
    tagger = NameTagger({}, frozenset(w for w, n in ordinary.items() if n >= ORDINARY_TEXTS))
    place: dict[str, int] = {}
    rows, labels = [], []
    for words, names in split:
        inside = [w.lower() in names for w in words]
        seen = [EDGE, *[UNKNOWN if own or w[0].isalpha() and rng.random() < HIDDEN else tagger.known(w)
                        for w, own in zip(words, inside)], EDGE]
        for i, (word, own) in enumerate(zip(words, inside)):
            if word[0].isalpha():
                form = "small" if own and rng.random() < LOWERED else shape(word)
                rows.append([place.setdefault(f, len(place)) for f in features(seen, i, form, i > 0 and inside[i - 1])])
                labels.append(own)
    if not any(labels):
        return NameTagger({"bias": -1.0}, tagger.ordinary)
    x, y, w = np.array(rows), np.array(labels, float), np.zeros(len(place))
    share = np.where(y > 0, 0.5 / y.mean(), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    moment = np.full(len(place), 1e-8)
    for _ in range(ROUNDS):
        error = (y - 1 / (1 + np.exp(-w[x].sum(axis=1)))) * share
        slope = np.bincount(x.ravel(), np.repeat(error, x.shape[1]), len(place)) - 1e-4 * w
        moment += slope ** 2
        w += 0.3 * slope / np.sqrt(moment)
    return NameTagger({f: round(float(w[i]), 5) for f, i in place.items()}, tagger.ordinary)


def with_known_names(df: DataFrame, key: str, text_col: str, names: DataFrame) -> DataFrame:
    """One row per key: its text without email addresses, and the words of known ``names`` in it."""
    texts = df.dropDuplicates([key]).select(key, F.regexp_replace(text_col, EMAIL_PATTERN, EMAIL_TOKEN).alias("text"))
    words = texts.select(key, F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}'’-]+"))).alias("name"))
    known = names.select(F.lower("name").alias("name")).where(F.length("name") > 1).distinct()
    hits = words.join(broadcast_if_small(known), "name").groupBy(key).agg(F.collect_set("name").alias("names"))
    return texts.join(hits, key, "left")


def learn_names(texts: DataFrame, key: str, sample: int = SAMPLE) -> NameTagger:
    """Fit a tagger on about ``sample`` of the texts with two or more words of known names, and
    as many that mention nobody: no word within their sentences is capitalised."""
    def some(df: DataFrame) -> list[tuple[str, frozenset[str]]]:
        total = df.count()
        if total > sample:
            df = df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * sample / total))
        return [(r["text"], frozenset(r["names"] or [])) for r in df.orderBy(key).select("text", "names").collect()]

    nobody = F.col("names").isNull() & ~F.col("text").rlike(r"[^.!?\s]\s+\p{Lu}") & F.col("text").rlike(r"\p{Ll}")
    return fit_tagger(some(texts.where(F.size("names") >= 2)) + some(texts.where(nobody)))


def mask_names(text: Column, names: Column, tagger: NameTagger) -> Column:
    """``struct<text, persons>``: a text with the names that are given or found replaced, and
    how many. NULL stays NULL, with no person."""
    @F.pandas_udf("text string, persons int")
    def masked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, known in batches:
            yield pd.DataFrame([(None, 0) if t is None else tagger.mask(t, frozenset([] if k is None else k))
                                for t, k in zip(texts, known)], columns=["text", "persons"])

    return masked(text, names)
