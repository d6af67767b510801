"""Toxicity of texts, trained not to react to which group is mentioned.

A text is the set of its words and of their beginnings, as insults take endings.
A logistic model is fitted on labelled texts; for
each that names a group of people, a copy naming another group of the same kind
is made, and differences between the two scores are penalised. Insults keep
their weight; mentions of a group lose theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachline.llm.common import bounded_sample, stored
from reachline.llm.linear import fit_linear, sigmoid

#: Words naming groups of people, by kind. Those of one row share language and form
#: and are swapped in turn; a word that two languages share stands in one row only.
IDENTITY_TERMS = {
    "gender": [
        "women men girls boys woman man",
        "femmes hommes filles garçons", "femme homme",
        "frauen männer mädchen jungen", "frau mann",
        "mujeres hombres chicas chicos", "mujer hombre"],
    "religion": [
        "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
        "musulman chrétien juif hindou bouddhiste athée", "musulmans chrétiens juifs hindous bouddhistes athées",
        "musulmane chrétienne juive", "muslime christen juden buddhisten atheisten",
        "muslimische christliche jüdische hinduistische buddhistische",
        "musulmán cristiano judío hindú budista ateo", "musulmanes cristianos judíos hindúes budistas ateos",
        "musulmana cristiana judía atea"],
    "origin": [
        "african asian european arab latino immigrant", "africans asians europeans arabs latinos immigrants",
        "africain asiatique européen arabe immigré", "africains asiatiques européens arabes immigrés",
        "africaine européenne immigrée", "afrikaner asiaten europäer araber einwanderer",
        "afrikanische asiatische europäische arabische",
        "africano asiático europeo inmigrante", "africanos asiáticos europeos árabes inmigrantes",
        "africana asiática europea"],
    "orientation": [
        "gay straight lesbian bisexual transgender", "gays lesbians bisexuals",
        "homosexuel hétérosexuel lesbienne bisexuel transgenre", "homosexuels hétérosexuels lesbiennes bisexuels transgenres",
        "schwule heterosexuelle lesben bisexuelle", "schwul heterosexuell lesbisch bisexuell",
        "homosexual heterosexual lesbiana", "homosexuales heterosexuales lesbianas bisexuales"],
    "age": [
        "old young elderly teenagers",
        "vieux jeunes", "vieille jeune", "alte junge", "senioren jugendliche", "viejo joven anciano", "viejos jóvenes ancianos"],
    "colour": [
        "black white brown", "blacks whites",
        "noir blanc", "noirs blancs", "noire blanche", "schwarze weiße", "negro blanco", "negros blancos", "negra blanca"],
}
#: Labelled texts the model is fitted on, at most, and words it knows.
SAMPLE = 12000
VOCABULARY = 300
#: Lengths of the beginnings of words, written with a dash.
STEMS = (4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")
SWAPS = {t: terms[(i + 1) % len(terms)] for rows in IDENTITY_TERMS.values() for terms in map(str.split, rows)
         for i, t in enumerate(terms)}


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def marks(words: set[str]) -> set[str]:
    """Words and their beginnings."""
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in STEMS])


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        known = self.weights.keys() & marks(words_of(text))
        return float(sigmoid(self.bias + sum(self.weights[w] for w in sorted(known))))


def telling_words(rows: DataFrame, size: int, min_texts: int = 3) -> list[str]:
    """The words and beginnings whose presence speaks most for the label, by the
    likelihood ratio of a two-by-two table; those in under ``min_texts`` texts are
    too rare."""
    n1, n = rows.agg(F.sum("label"), F.count("*")).first()

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(marks(words_of(t))) for t in texts], dtype=object)

    seen = rows.select("label", F.explode(found("text")).alias("word")).groupBy("word").agg(
        F.sum("label").cast("double").alias("a"), F.count("*").cast("double").alias("both"))
    part = lambda k, m, r: F.when(k > 0, k * F.log(k / (m * F.lit(float(r))))).otherwise(0.0)
    a, both = F.col("a"), F.col("both")
    gain = part(a, both, n1 / n) + part(both - a, both, 1 - n1 / n) + part(
        n1 - a, n - both, n1 / n) + part(n - both - n1 + a, n - both, 1 - n1 / n)
    return [r["word"] for r in seen.where((both >= min_texts) & (a * float(n) > both * float(n1))).orderBy(gain.desc(), "word").limit(size).collect()]


def learn_toxicity(labelled: DataFrame, sample: int = SAMPLE, vocabulary: int = VOCABULARY,
                   penalty: float = 10.0, id_col: str = "doc_id") -> ToxicityModel:
    """Fit on rows of (``doc_id``, ``text``, ``label`` 0 or 1), on about ``sample``
    of them. Rows without a label are left out; with none left, or only one label,
    every text gets the same score."""
    rows = stored(bounded_sample(labelled.where("label is not null and text is not null"), id_col, sample).select(
        id_col, "text", "label"), "toxicity-sample")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, 6.0 if counts.get(1) else -6.0)
    known = sorted({*telling_words(rows, vocabulary), *marks(set(SWAPS))})
    place = {w: i for i, w in enumerate(known)}

    @F.pandas_udf("own array<int>, swapped array<int>")
    def places(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            words = words_of(t)
            out.append([[place[m] for m in place.keys() & marks(w)] for w in (words, {SWAPS.get(w, w) for w in words})])
        return pd.DataFrame(out, columns=["own", "swapped"])

    got = rows.select(id_col, "label", places("text").alias("p")).select(id_col, "label", "p.*").orderBy(id_col).toPandas()
    # Words in no text would get no weight.
    used = np.unique(np.concatenate([np.asarray(k, int) for c in ("own", "swapped") for k in got[c]]))
    x, swapped = (np.zeros((len(got), len(used)), np.float32) for _ in range(2))
    for m, column in ((x, got["own"]), (swapped, got["swapped"])):
        for i, k in enumerate(column):
            m[i, np.searchsorted(used, np.asarray(k, int))] = 1
    y = got["label"].to_numpy() > 0
    share = y.mean()
    w = fit_linear(x, y, "logistic", 1e-3, weights=np.where(y, 0.5 / share, 0.5 / (1 - share)),
                   pairs=(swapped - x)[(swapped != x).any(axis=1)], pair_penalty=penalty)
    return ToxicityModel({known[k]: float(w[i]) for i, k in enumerate(used) if abs(w[i]) > 1e-6}, float(w[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A text's toxicity from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t or "") for t in batch], dtype=float)

    return score(text)
