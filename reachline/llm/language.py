"""Language identification in two steps: the family, then the language in it.

A text is the frequencies of its letter triples (by bytes, in lower case, other
characters read as blanks). One linear model per family picks the family; within
it, a linear support vector machine for every pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachline.llm.linear import fit_linear, sigmoid

#: ISO 639-1 codes by family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["ar", "he", "mt"],
}
UNKNOWN = "und"
#: Texts of each language that the models are fitted on, about, at most.
SAMPLE = 400
BITS = 11
LETTER = regex.compile(r"\p{L}")
TO_BLANK = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def family_of(lang: str) -> str:
    return next((f for f, codes in FAMILIES.items() if lang in codes), lang)


def triples(text: str) -> np.ndarray | None:
    """Square roots of the shares of a text's letter triples, hashed; a unit
    vector. None if the text has no letter."""
    if not LETTER.search(text):
        return None
    letters = b" ".join(text.lower().encode("utf-8", "replace").translate(TO_BLANK).split())
    a = np.frombuffer(b"  " + letters + b"  ", np.uint8).astype(np.uint32)
    mixed = (a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    """Families with their languages, one weight row per family, and one per pair."""

    families: list[tuple[str, list[str]]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        odds = sigmoid(self.family_weights[:, :-1] @ x + self.family_weights[:, -1])
        best = int(np.argmax(odds))
        sure = float(odds[best] / max(odds.sum(), 1e-9))
        langs = self.families[best][1]
        if len(langs) == 1:
            return langs[0], sure
        votes = dict.fromkeys(langs, 0.0)
        for a, b in combinations(langs, 2):
            w = self.pairs[a, b]
            p = float(sigmoid(4 * (w[:-1] @ x + w[-1])))
            votes[b] += p
            votes[a] += 1 - p
        lang = max(langs, key=votes.get)
        return lang, sure * votes[lang] / (len(langs) - 1)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id") -> LanguageModel | None:
    """Fit on rows of (``doc_id``, ``text``, ``lang``), on about ``sample`` rows of
    each language. Rows whose language is null or whose text has no letter are
    left out; None if no row is left."""
    labelled = labelled.where("lang is not null")
    per_lang = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not per_lang:
        return None
    kept = F.lit(False)
    for lang, n in per_lang.items():
        kept = kept | ((F.col("lang") == lang) & (F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int((1 << 30) * min(1, sample / n))))

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([triples(t or "") for t in texts], dtype=object)

    got = labelled.where(kept).orderBy(id_col).select("lang", features("text").alias("x")).toPandas().dropna()
    if got.empty:
        return None
    x, y = np.stack(list(got["x"])), got["lang"].to_numpy()
    langs = sorted(set(y))
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(family_of(lang), []).append(lang)
    own = np.array([family_of(v) for v in y])
    evenly = lambda c: np.where(c, 0.5 / max(c.mean(), 1e-9), 0.5 / max(1 - c.mean(), 1e-9))
    if len(families) > 1:
        rows = np.stack([fit_linear(x, own == f, "logistic", 1e-5, weights=evenly(own == f)) for f in families])
    else:
        rows = np.zeros((1, x.shape[1] + 1))
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            of = (y == a) | (y == b)
            pairs[a, b] = fit_linear(x[of], y[of] == b, "hinge", 1e-4, weights=evenly(y[of] == b))
    return LanguageModel(list(families.items()), rows, pairs)


def identify_language(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang_pred, score>`` of a text: a learned language and how sure it
    is, from 0 to 1. ``und`` and 0 for a text that is null or has no letter, or
    without a model."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch:
                x = triples(t) if t and model else None
                rows.append((UNKNOWN, 0.0) if x is None else model.predict(x))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Spark repeats a deterministic function for a filter on its result, with workers and buffers of its own.
    return predict.asNondeterministic()(text)
