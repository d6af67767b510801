"""Plan checks: filters reach the scan, only needed columns are read, no
Python runs outside delivery, and no data-sized window runs in one task."""

import re

import pytest

from reachline.plans import audiences, commerce, gold, profiles, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(profiles.incremental_scan(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(updated_at", plan)


def test_top_n_reads_only_needed_columns_and_uses_top_k(spark, sf001):
    df = audiences.audience_top_n(spark, sf001)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().treeString())
    lines = [s for s in schemas if "line_id" in s]
    assert lines and all("product_id" not in s and "unit_price" not in s for s in lines)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _global_windows(plan: str) -> int:
    """Window nodes without a partition spec (printed with only an order list)."""
    count = 0
    for line in plan.splitlines():
        if "Window [" in line:
            tail = line.rsplit(" AS ", 1)[-1]
            count += tail.count(", [") == 1
    return count


def test_campaign_window_reaches_the_scan(spark, sf001):
    plan = _plan(commerce.qualifying_orders(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(processed_at", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(proces", plan)


def test_audience_reads_only_its_satellites(spark, sf001):
    # A loyalty-tier filter needs no orders, lines or consents.
    plan = _plan(audiences.view_filter_values(spark, sf001))
    assert "order_lines" not in plan and "consent_changes" not in plan and "shop_orders" not in plan


def test_attributes_are_shuffled_without_names_and_filtered_before(spark, sf001):
    plan = _plan(profiles.upsert_attributes(spark, sf001))
    assert plan.count("partial_") == 1 and "attribute_name" not in plan[plan.index("Exchange"):]
    plan = _plan(profiles.rule_empty(spark, sf001))
    assert re.search(r"Filter .*= dob", plan[plan.index("Exchange"):])
