"""Credit for leads shared between all traffic sources on the way to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from reachline.functions import strip
from reachline.operators.ordered import with_neighbors
from reachline.operators.web import first_received

START, LEAD, NONE = "(start)", "(lead)", "(none)"


def source_moves(events: DataFrame) -> DataFrame:
    """How often visitors move from one step to the next: ``moved_from``, ``moved_to``, ``moves``.

    A visitor's events in order of time form paths. A lead submission ends one, and so
    does the visitor's last event. Only neighbouring events matter for a move, so a visitor
    with very many events is spread over tasks."""
    source = F.coalesce(F.nullif(F.lower(strip("source")), F.lit("")), F.lit("direct"))
    rows = first_received(events).select(
        F.coalesce(F.concat(F.lit("c"), F.col("customer_id").cast("string")), F.concat(F.lit("d"), "device_id"),
                   F.concat(F.lit("s"), "session_id")).alias("visitor"),
        "occurred_at", "event_id", source.alias("source"), (F.lower(strip("event_type")) == "lead_submit").alias("lead"))
    near = with_neighbors(rows, ["visitor"], ["occurred_at", "event_id"], ["source", "lead"])
    begins = ~F.col("_has_prev") | F.col("_prev_lead")
    step = lambda a, b: F.struct(a.alias("moved_from"), b.alias("moved_to"))
    here, there = F.col("source"), F.col("_prev_source")
    moves = F.array_compact(F.array(
        F.when(begins, step(F.lit(START), here)).when(here != there, step(there, here)),
        F.when(F.col("lead"), step(here, F.lit(LEAD))).when(~F.col("_has_next"), step(here, F.lit(NONE)))))
    return near.select(F.explode(moves).alias("m")).groupBy("m").agg(F.count("*").alias("moves")).select("m.*", "moves")


def removal_effects(moves: dict[tuple[str, str], int]) -> tuple[list[str], np.ndarray]:
    """The share of all leads that would be lost if each source led nowhere.

    With the expected visits N between sources, a path from the start ever reaches source s
    with chance N[start, s] / N[s, s], and from there a lead with chance l[s]. All of that is lost."""
    names = sorted({n for pair in moves for n in pair} - {START, LEAD, NONE})
    place = {n: i for i, n in enumerate([START, *names])}
    chance, lead = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for (a, b), n in moves.items():
        total[place[a]] += n
        if b == LEAD:
            lead[place[a]] += n
        elif b != NONE:
            chance[place[a], place[b]] += n
    total = np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(place)) - chance / total[:, None])
    reached = visits @ (lead / total)
    if reached[0] <= 0:
        return names, np.zeros(len(names))
    return names, (visits[0] / np.diag(visits) * reached / reached[0])[1:]


def channel_credit(events: DataFrame) -> DataFrame:
    """One row per source: ``last_touch_leads``, its ``removal_effect`` and its ``credit``, the share of
    all leads by that effect. Credits add up to the leads; without leads all are 0.

    The driver solves the chain of moves between sources, one row per pair of them."""
    moves = {(r["moved_from"], r["moved_to"]): r["moves"] for r in source_moves(events).collect()}
    schema = "source string, last_touch_leads bigint, removal_effect double, credit double"
    if not moves:
        return events.sparkSession.createDataFrame([], schema)
    names, effects = removal_effects(moves)
    leads = {n: moves.get((n, LEAD), 0) for n in names}
    shared = effects / effects.sum() * sum(leads.values()) if effects.sum() > 0 else effects
    return events.sparkSession.createDataFrame(
        [(n, leads[n], float(e), float(c)) for n, e, c in zip(names, effects, shared)], schema)
