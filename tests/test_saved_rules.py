"""Saved rule audiences: any field, any operator, and faults that stay with their audience."""

import json
import os

import pytest
from compare import assert_same

from reachline.operators.audiences import RULE_OPERATORS, rule_audiences
from reachline.plans import profiles, profiles_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_rules_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(profiles.saved_rule_audiences(spark, root), root, profiles_sql.SAVED_RULE_AUDIENCES_SQL)


@pytest.fixture(scope="module")
def store(spark):
    people = spark.createDataFrame([("a", "a@x.test"), ("b", None), ("c", "c@y.test")], "external_id string, email string")
    values = [("a", "lifetime_value", "1,200"), ("b", "lifetime_value", " 50 "), ("c", "lifetime_value", None),
              ("a", "tier", "gold"), ("a", "tier", "silver"), ("b", "born", "soon"), ("c", "born", "1990-02-03")]
    return people, spark.createDataFrame(values, "external_id string, attribute_name string, attribute_value string")


def evaluate(store, saved):
    members, broken = rule_audiences(*store, {k: v if isinstance(v, str) else json.dumps(v) for k, v in saved.items()},
                                     "2025-07-01", numeric_names=("lifetime_value",), number=profiles.loose_number)
    found = {k: set() for k in saved if k not in broken}
    for r in members.collect():
        found[r.segment_id].add(r.external_id)
    return found, broken


def test_every_operator_works_on_attributes(store):
    fits = {"in_list": "50,60", "not_in_list": "1", "before": "2024-01-01", "after": "1980-01-01", "last_n_days": 90,
            "next_n_days": 3}
    saved = {i: {"filters": [{"field": "lifetime_value", "operator": op, "value": fits.get(op, 50), "value2": 2000}]}
             for i, op in enumerate(RULE_OPERATORS)}
    found, broken = evaluate(store, saved)
    assert not broken
    by_name = {op: found[i] for i, op in enumerate(RULE_OPERATORS)}
    assert by_name["between"] == by_name["greater_than_or_equals"] == by_name["is_not_empty"] == {"a", "b"}
    assert by_name["greater_than"] == {"a"} and by_name["equals"] == {"b"} and by_name["is_empty"] == {"c"}


def test_faults_stay_with_their_audience(store):
    rule = lambda **spec: {"filters": [{"field": "lifetime_value", "operator": "greater_than", "value": 40} | spec]}
    found, broken = evaluate(store, {
        1: rule(), 2: rule(operator="sounds_like"), 3: rule(value="many"), 4: rule(value=None), 5: "{cut off", 6: "[1]",
        7: {"filters": [{"operator": "equals"}]}, 8: rule(field="born", operator="before", value="2000-01-01"),
        9: rule(field="born", operator="after", value="some day"), 10: {"logic": "XOR", "filters": [rule()["filters"][0]] * 2},
        11: {"filters": []}, 12: rule(field="tier", operator="equals", value="silver"), 13: rule(field="unknown")})
    assert set(broken) == {2, 3, 4, 5, 6, 7, 9, 10} and all(broken.values())
    assert found == {1: {"a", "b"}, 8: {"c"}, 11: {"a", "b", "c"}, 12: {"a"}, 13: set()}
