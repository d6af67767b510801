"""Roles in chat transcripts, and turns in one canonical form.

A transcript names its speakers now and then, in one style or another. A hidden
Markov model has the roles as states: a speaker marker, the length of a line and
whether it asks something speak for a role, and roles tend to alternate. The most
likely sequence (Viterbi) gives every line its role.

A conversation is decoded in blocks of turns. What a block does to the scores of
the roles is a small matrix, so very long conversations are decoded in parallel:
first the matrices, then the roles at the borders, then the lines.

A transcript held in one text has no turns yet. There every line either opens a
turn or goes on with the one before, the same model decides which, and the lines
of a turn are joined again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: Ways to name a speaker at the start of a line.
MARKERS = {
    "system": r"(?i)^\s*(<\|im_start\|>\s*system\b|<<SYS>>|#*\s*(system|instructions?)\s*:)\s*",
    "user": r"(?i)^\s*(<\|im_start\|>\s*user\b|\[INST\]|#*\s*(user|human|customer|question|q)\s*:)\s*",
    "assistant": r"(?i)^\s*(<\|im_start\|>\s*assistant\b|\[/INST\]|#*\s*(assistant|bot|ai|agent|answer|a)\s*:)\s*",
}
#: Log-probabilities: which role opens a conversation, and which follows which.
START = np.log([0.3, 0.65, 0.05])
FOLLOW = np.log([[0.02, 0.93, 0.05], [0.01, 0.04, 0.95], [0.01, 0.94, 0.05]])
#: Log-odds of a role when its marker is there, and when a line asks something.
MARKED = 12.0
ASKS = {"system": -1.0, "user": 0.5, "assistant": -0.3}
#: Turn numbers in a block.
BLOCK = 256
#: Tags that open a turn also in the middle of a line, and the one that ends a turn.
TAG = re.compile(r"(?<=[^\n])(?=<\|im_start\|>|\[/?INST\])")
END_TAG = re.compile(r"\s*<\|im_end\|>\s*$")
SPEAKERS = [re.compile(MARKERS[r], re.ASCII) for r in ROLES]
#: How likely a line without a marker opens a turn when no empty line precedes it.
OPENS = 0.02


def marker(text: Column) -> Column:
    """The role whose marker a line starts with, or null."""
    return F.coalesce(*[F.when(text.rlike(p), F.lit(r)) for r, p in MARKERS.items()])


def length_habits(turns: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and deviation of the log-length of each role's lines, from the marked
    ones; the same for all roles where there are too few."""
    size = F.log1p(F.length("text").cast("double"))
    got = {r["m"]: r for r in turns.select(marker(F.col("text")).alias("m"), size.alias("s")).groupBy("m").agg(
        F.avg("s").alias("mean"), F.stddev_pop("s").alias("dev"), F.count("s").alias("n")).collect()}
    if any(r not in got or got[r]["n"] < 20 for r in ROLES[1:]):
        return dict.fromkeys(ROLES, (5.0, 2.0))
    return {r: (got[r]["mean"], max(got[r]["dev"], 0.3)) if r in got and got[r]["n"] >= 20 else (5.0, 2.0) for r in ROLES}


def evidence(text: Column, habits: dict[str, tuple[float, float]]) -> Column:
    """What a line says for each role, as an array of log-likelihoods."""
    size, named, asks = F.log1p(F.length(text).cast("double")), marker(text), text.rlike(r"\?\s*$")
    return F.array(*[F.coalesce(
        -0.5 * F.pow((size - mean) / dev, F.lit(2.0)) - float(np.log(dev)) + F.when(asks, ASKS[r]).otherwise(0.0)
        + F.when(named == r, MARKED).otherwise(0.0), F.lit(0.0)) for r, (mean, dev) in habits.items()])


def block_matrix(lines: np.ndarray, first: bool) -> np.ndarray:
    """Best log-score from each role before a block to each role at its end. The
    first block of a conversation has the same row for all."""
    total = (np.tile(START, (3, 1)) if first else FOLLOW) + lines[0]
    for own in lines[1:]:
        total = (total[:, :, None] + FOLLOW[None]).max(axis=1) + own
    return total


def block_roles(lines: np.ndarray, before: np.ndarray | None, last: int | None) -> list[int]:
    """The best roles of a block's lines, given the scores of the roles before it
    (None: it opens the conversation) and its last role (None: the best)."""
    score = (START if before is None else (before[:, None] + FOLLOW).max(axis=0)) + lines[0]
    back = []
    for own in lines[1:]:
        each = score[:, None] + FOLLOW
        back.append(each.argmax(axis=0))
        score = each.max(axis=0) + own
    role = int(score.argmax()) if last is None else last
    found = [role]
    for b in reversed(back):
        role = int(b[role])
        found.append(role)
    return found[::-1]


def border_roles(turns: DataFrame) -> DataFrame:
    """For every block of the conversations with several: the scores of the roles
    before it and the role at its end (``conv_id``, ``block``, ``before``, ``last``)."""
    several = turns.groupBy("conv_id").agg(F.min("block").alias("a"), F.max("block").alias("b")).where("a < b")

    def matrix(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["turn", "text"])
        m = block_matrix(np.stack(list(rows["evidence"])), rows["block"].iloc[0] == rows["a"].iloc[0])
        return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "block": rows["block"].iloc[:1], "m": [m.ravel()]})

    def walk(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        score, scores, back = np.zeros(3), [], []
        for i, m in enumerate(blocks["m"]):
            scores.append(score)
            each = score[:, None] + np.asarray(m).reshape(3, 3)
            back.append(each.argmax(axis=0))
            score = each.max(axis=0)
        role, last = int(score.argmax()), []
        for b in reversed(back):
            last.append(role)
            role = int(b[role])
        return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"], "before": scores, "last": last[::-1]})

    key = dict(turns.dtypes)["conv_id"]
    blocks = turns.join(several, "conv_id").groupBy("conv_id", "block").applyInPandas(
        matrix, f"conv_id {key}, block long, m array<double>")
    return blocks.groupBy("conv_id").applyInPandas(
        walk, f"conv_id {key}, block long, before array<double>, last int")


def recover_roles(turns: DataFrame) -> DataFrame:
    """One row per row of (``conv_id``, ``turn``, ``text``): these, the recovered
    ``role``, ``content`` (the text without its marker) and ``rendered``, the turn in
    canonical form.

    Lines of one conversation with the same turn are ordered by text. A line without
    a conversation or turn is judged alone. A null text counts as an empty one that
    says nothing. Other columns are left out.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("text"))
    habits = length_habits(turns)
    turns = turns.withColumn("evidence", evidence(F.col("text"), habits)).withColumn(
        "block", F.floor(F.col("turn") / BLOCK).cast("long"))
    alone = turns.where("conv_id is null or turn is null").withColumn(
        "role", F.array_position("evidence", F.array_max("evidence")).cast("int") - 1)
    chained = turns.where("conv_id is not null and turn is not null")
    borders = border_roles(chained)
    key, number = dict(turns.dtypes)["conv_id"], dict(turns.dtypes)["turn"]

    def decode(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["turn", "text"], kind="stable")
        before, last = rows["before"].iloc[0], rows["last"].iloc[0]
        inside = before is not None
        opens = not inside or not np.any(before)
        rows["role"] = block_roles(np.stack(list(rows["evidence"])), None if opens else np.asarray(before),
                                   int(last) if inside else None)
        return rows[["conv_id", "turn", "text", "role"]]

    decoded = chained.join(borders, ["conv_id", "block"], "left").groupBy("conv_id", "block").applyInPandas(
        decode, f"conv_id {key}, turn {number}, text string, role int")
    role = F.get(F.array(*[F.lit(r) for r in ROLES]), F.col("role"))
    text = F.col("text")
    # Only the marker itself goes: what follows may look like another one.
    content = F.trim(F.coalesce(*[F.when(text.rlike(p), F.regexp_replace(text, p, "")) for p in MARKERS.values()], text))
    return alone.select("conv_id", "turn", "text", "role").unionByName(decoded).select(
        "conv_id", "turn", "text", role.alias("role"), content.alias("content")).withColumn(
        "rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("\n")))


def speaker(line: str) -> tuple[int | None, int]:
    """The role (its place in ROLES) whose marker a line starts with, and where the
    message begins."""
    for role, pattern in enumerate(SPEAKERS):
        if found := pattern.match(line):
            return role, found.end()
    return None, 0


def unnamed_between(text: str) -> tuple[int, int]:
    """How often one passage set off by an empty line stands between two named turns,
    and how often both are of one role, so that the passage was someone else's turn."""
    total = same = passages = 0
    before, blank = None, False
    for line in TAG.sub("\n", text).split("\n"):
        if not line.strip():
            blank = True
            continue
        role, _ = speaker(line)
        if role is None:
            passages += blank
        else:
            if passages == 1 and before:
                total += 1
                same += role == before
            before, passages = role, 0
        blank = False
    return total, same


def find_turns(text: str, opens_after_blank: float) -> list[tuple[str, str]]:
    """(role, content) of each turn of a transcript."""
    follow, asks = FOLLOW.T.tolist(), [ASKS[r] for r in ROLES]
    odds = {blank: (float(np.log(p)), float(np.log(1 - p))) for blank, p in ((False, OPENS), (True, opens_after_blank))}
    lines = TAG.sub("\n", text).split("\n")
    score, back, blank = None, [], False
    for i, line in enumerate(lines):
        if not line.strip():
            blank = True
            continue
        named, begin = speaker(line)
        opens, goes_on = odds[blank] if named is None else (0.0, 0.0)
        own = asks if line.rstrip().endswith("?") else (0.0, 0.0, 0.0)
        came, scores = [], []
        for role in range(3):
            if score is None:
                best, source = float(START[role]), None
            else:
                each = [a + b for a, b in zip(score, follow[role])]
                best = max(each)
                source = each.index(best)
            best += opens + (MARKED if named == role else 0.0)
            new = score is None or best > score[role] + goes_on
            came.append((new, source if new else role))
            scores.append((best if new else score[role] + goes_on) + own[role])
        back.append((i, begin, came))
        score, blank = scores, False
    if score is None:
        return []
    turns, role, end = [], score.index(max(score)), len(lines)
    for i, begin, came in reversed(back):
        new, source = came[role]
        if new:
            # A marker is part of the message where the line does not open its role's turn.
            said = [lines[i][begin:], *lines[i + 1:end]]
            turns.append((ROLES[role], END_TAG.sub("", "\n".join(said)).strip()))
            end = i
        role = source
    return turns[::-1]


def recover_turns(transcripts: DataFrame, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """The turns of transcripts that are each held in one text: one row per turn with
    the transcript's id, ``turn`` (from 0), the recovered ``role``, ``content`` (without
    its marker) and ``rendered``, the turn in canonical form.

    A turn begins at a speaker marker. A turn of an unnamed speaker is told by the
    roles around it, mostly after an empty line; whether empty lines separate turns or
    only paragraphs is learned from all transcripts. Null and blank texts have no
    turns. Other columns are left out.
    """
    texts = transcripts.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([unnamed_between(t) for t in batch["_text"]], columns=["total", "same"]).sum().to_frame().T

    seen = texts.select("_text").mapInPandas(count, "total long, same long").agg(F.sum("total"), F.sum("same")).first()
    opens_after_blank = ((seen[1] or 0) + 0.5) / ((seen[0] or 0) + 2.5)

    @F.pandas_udf("array<struct<role string, content string>>")
    def turns(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(role=r, content=c) for r, c in find_turns(t, opens_after_blank)] for t in batch],
                            dtype=object)

    return texts.select(id_col, F.posexplode(turns("_text")).alias("turn", "_t")).select(
        id_col, "turn", "_t.role", "_t.content").withColumn(
        "rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("\n")))
