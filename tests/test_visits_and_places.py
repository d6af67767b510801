"""Shared credit for leads, visitors from stored sketches, and nearest stores."""

import os
from collections import Counter

import numpy as np
import pytest
from compare import assert_same

from reachline.operators.attribution import channel_credit
from reachline.operators.customers import nearest_store
from reachline.plans import profiles, profiles_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_store_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(profiles.nearest_store(spark, root), root, profiles_sql.NEAREST_STORE_SQL)


def test_nearest_store_at_the_edges_of_the_map(spark):
    rng = np.random.default_rng(4)
    people = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(-90, 90, 400), rng.uniform(-180, 180, 400)))]
    people += [(900, 90.0, 180.0), (901, -90.0, 0.0), (902, 10.0, -180.0), (903, 10.0, 179.99)]
    shops = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(-90, 90, 40), rng.uniform(-180, 180, 40)))]
    shops += [(50, 10.0, 180.0), (51, 10.0, -180.0), (52, 89.9, 5.0)]

    def km(a, b):
        (x, y), (u, v) = np.radians(a[1:]), np.radians(b[1:])
        return 2 * 3961 * 1.60934 * np.arcsin(np.sqrt(np.sin((u - x) / 2) ** 2 + np.cos(x) * np.cos(u) * np.sin((v - y) / 2) ** 2))

    found = {r.customer_id: r for r in nearest_store(
        spark.createDataFrame(people, "customer_id bigint, latitude double, longitude double"),
        spark.createDataFrame(shops, "store_id int, latitude double, longitude double")).collect()}
    for p in people:
        assert abs(found[p[0]].distance_km - min(km(p, s) for s in shops)) < 1e-6


def brute_credit(paths):
    """Leads lost without each source, by following the chain step by step."""
    moves = Counter(m for p in paths for m in zip(p, p[1:]))
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n
    names = sorted({x for p in paths for x in p[1:-1]})

    def chance(removed):
        held, won = {"start": 1.0}, 0.0
        for _ in range(3000):
            after = Counter()
            for a, p in held.items():
                for (x, b), n in moves.items():
                    if x == a and b != removed:
                        if b == "lead":
                            won += p * n / total[a]
                        elif b != "none":
                            after[b] += p * n / total[a]
            held = after
        return won

    p = chance(None)
    effects = {n: 1 - chance(n) / p for n in names}
    leads = sum(path[-1] == "lead" for path in paths)
    return {n: (e, leads * e / sum(effects.values())) for n, e in effects.items()}


def test_credit_equals_step_by_step_removal(spark):
    visits = {"a": ["ads", "mail", "mail", "ads!"], "b": ["mail", None, "seo"], "c": ["seo!", "ads", "seo!"], "d": ["  ADS ", "seo"],
              "e": ["mail!", "mail"]}
    rows, paths = [], []
    for device, sources in visits.items():
        path = ["start"]
        for i, s in enumerate(sources):
            name = (s or "direct").strip("! ").lower()
            lead = (s or "").endswith("!")
            rows += [(f"{device}{i}", None, device, "s", " Lead_Submit" if lead else "view", s and s.rstrip("!"), i, i)] * (1 + i % 2)
            path += [name] if path[-1] != name else []
            if lead:
                paths.append([*path, "lead"])
                path = ["start"]
        if len(path) > 1:
            paths.append([*path, "none"])
    events = spark.createDataFrame(rows, "event_id string, customer_id bigint, device_id string, session_id string, event_type string, "
                                         "source string, occurred_at int, received_at int")
    found = {r.source: r for r in channel_credit(events).collect()}
    want = brute_credit(paths)
    assert found.keys() == want.keys()
    for name, (effect, credit) in want.items():
        assert abs(found[name].removal_effect - effect) < 1e-9 and abs(found[name].credit - credit) < 1e-9
    assert found["seo"].last_touch_leads == 2 and sum(r.last_touch_leads for r in found.values()) == 4
    assert channel_credit(events.limit(0)).count() == 0
