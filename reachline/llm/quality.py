"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear chain scores a line by its own features, by
those of its neighbours and by whether its neighbours got the same label;
forward-backward gives each line's probability of being good, and a document's
quality is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachline.llm.common import bounded_sample

#: Labelled documents the field is fitted on, at most.
SAMPLE = 3000
#: Lines of each of them that are used; scoring uses all lines.
FIT_LINES = 2000
#: Bytes of text whose features are made at once.
PORTION = 4 << 20

UPPER, DIGIT, SYMBOL, STRONG = 1, 2, 3, 4
KINDS = np.zeros(256, np.uint8)
KINDS[ord("A"):ord("Z") + 1] = UPPER
KINDS[ord("0"):ord("9") + 1] = DIGIT
KINDS[list(b"#*$%&|<>{}[]~^=_\\/@+")] = SYMBOL
KINDS[list(b"!?")] = STRONG
N_FEATURES = 14


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of some texts, their lengths in bytes, and the number
    of lines of each text. An empty text has one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    kinds = KINDS[data]
    share = lambda k: np.add.reduceat(kinds == k, starts, dtype=np.int64) / np.maximum(size, 1)
    words, distinct, seen_before, lines = [], [], [], []
    for text in texts:
        seen: set[bytes] = set()
        parts = text.split(b"\n")
        lines.append(len(parts))
        for line in parts:
            own = line.split()
            words.append(len(own))
            distinct.append(len(set(own)))
            seen_before.append(len(own) > 0 and line in seen)
            seen.add(line)
    words, lines = np.array(words), np.array(lines)
    repeated = 1 - np.array(distinct) / np.maximum(words, 1)
    repeated[words == 0] = 0
    symbols = np.minimum(share(SYMBOL) * 4, 1)
    capitals = share(UPPER)
    own = np.stack([symbols, capitals, share(DIGIT), np.minimum(share(STRONG) * 4, 1), repeated,
                    np.array(seen_before, float), np.log1p(size) / 8, (words == 0).astype(float)], axis=1)
    around = own[:, [0, 1, 4]]
    first = np.zeros(len(own), bool)
    first[np.concatenate([[0], np.cumsum(lines)[:-1]])] = True
    before, after = np.roll(around, 1, axis=0), np.roll(around, -1, axis=0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.hstack([own, before, after]).astype(np.float32), size, lines


def forward_backward(scores: np.ndarray, lines: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of having its predecessor's label.

    ``scores`` is the log-odds of good by a line's features; ``lines`` the number
    of lines of each text. All texts move one line at a time together.
    """
    order = np.argsort(-lines, kind="stable")
    first = np.concatenate([[0], np.cumsum(lines)[:-1]])[order]
    lengths = lines[order]
    half = np.clip(scores, -30, 30) / 2
    own = np.exp(np.stack([-half, half], axis=1))
    keep = np.exp(stay)
    forward, backward = np.empty_like(own), np.ones_like(own)
    steps = int(lengths[0]) if len(lengths) else 0
    live = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than each step
    for t in range(steps):
        i = first[:live[t]] + t
        a = own[i]
        if t:
            b = forward[i - 1]
            a = a * (keep * b + b[:, ::-1])
        forward[i] = a / a.sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        i = first[:live[t]] + t
        b = own[i] * backward[i]
        b = keep * b + b[:, ::-1]
        backward[i - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    same = np.ones(len(own))
    if len(own) > 1:
        ahead = own[1:] * backward[1:]
        alike = keep * (forward[:-1] * ahead).sum(axis=1)
        same[1:] = alike / (alike + (forward[:-1] * ahead[:, ::-1]).sum(axis=1))
    same[np.concatenate([[0], np.cumsum(lines)[:-1]]).astype(int)] = 1
    return both[:, 1] / both.sum(axis=1), same


@dataclass
class LineField:
    """Weights of the features, the bias last, and the bonus for keeping a label."""

    weights: np.ndarray
    stay: float

    def quality(self, texts: list[bytes]) -> np.ndarray:
        x, size, lines = line_features(texts)
        good, _ = forward_backward(x @ self.weights[:-1] + self.weights[-1], lines, self.stay)
        first = np.concatenate([[0], np.cumsum(lines)[:-1]])
        length = size + 1e-6
        return np.add.reduceat(good * length, first) / np.add.reduceat(length, first)


def fit_field(x: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int = 120, l2: float = 1e-3) -> LineField:
    """Fit by maximum likelihood. A document's label stands for each of its lines,
    every document counts the same, and both labels count the same."""
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    per_doc = np.where(good > 0, 0.5 / share, 0.5 / (1 - share)) / lines / len(lines)
    weight, label = np.repeat(per_doc, lines), np.repeat(good, lines).astype(float)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = z = np.zeros(x.shape[1] + 1)
    step = 1.0 / (0.25 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1] * 4 + l2)
    t = 1.0
    for _ in range(steps):
        p, same = forward_backward(x @ z[:-1], lines, z[-1])
        grad = np.concatenate([x.T @ (weight * (label - p)), [(weight * (1 - same)).sum()]]) - l2 * z
        new = z + step * grad
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        z, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return LineField(w[:-1], float(w[-1]))


def learn_quality(labelled: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id") -> LineField:
    """Fit the field on rows of (``doc_id``, ``text``, ``label`` 0 or 1), on about
    ``sample`` of them and the first ``FIT_LINES`` lines of each. Rows without a label are left out; with none left, or only
    one label, every text scores the share of label 1, or 0.5."""
    rows = bounded_sample(labelled.where("label is not null"), id_col, sample)

    @F.pandas_udf("lines int, x array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            x, _, _ = line_features([bytes(t or b"")])
            x = x[:FIT_LINES]
            out.append((len(x), x.ravel()))
        return pd.DataFrame(out, columns=["lines", "x"])

    got = rows.orderBy(id_col).select("label", features(F.col("text").cast("binary")).alias("f")).select(
        "label", "f.lines", "f.x").toPandas()
    labels = got["label"].to_numpy(float)
    if len(got) == 0 or labels.min() == labels.max():
        odds = 0.0 if len(got) == 0 else (6.0 if labels[0] else -6.0)
        return LineField(np.concatenate([np.zeros(N_FEATURES), [odds]]), 0.0)
    return fit_field(np.concatenate(list(got["x"])).reshape(-1, N_FEATURES), got["lines"].to_numpy(), labels)


def quality_score(text: Column, field: LineField) -> Column:
    """A text's quality from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [bytes(t or b"") for t in batch]
            out, start, held = [], 0, 0
            for i, t in enumerate(texts):
                held += len(t)
                if held >= PORTION or i == len(texts) - 1:
                    out.append(field.quality(texts[start:i + 1]))
                    start, held = i + 1, 0
            yield pd.Series(np.concatenate(out) if out else [], dtype=float)

    return score(text.cast("binary"))
