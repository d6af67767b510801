"""Merged stores, shared identities, saved audiences, replayed deliveries and journeys."""

import json

from compare import assert_same, duck
from pyspark.sql import functions as F

from reachline.operators.audiences import strictly_true
from reachline.operators.graph import resolve_identities
from reachline.plans import activation, commerce, journeys_sql, profiles, quality
from reachline.sources.tables import tables


def test_journey_orders_match_sql(spark, sf001):
    assert_same(commerce.journey_performance(spark, sf001), sf001, journeys_sql.JOURNEY_PERFORMANCE_SQL)


def test_refused_domain_is_delivered_once_by_the_next_run(spark, sf001):
    assert_same(activation.failed_delivery_replay(spark, sf001), sf001, journeys_sql.FAILED_DELIVERY_REPLAY_SQL)


def test_identities_equal_a_union_find(spark):
    # Contacts made up for the test: a chain over an email and a phone, a shared id, and rows without keys.
    rows = [(1, " 7 ", "a@x.test", None), (2, None, "A@x.test ", "5550001111"), (3, "0", "none", "(555) 000-1111"),
            (4, "7", None, "123"), (5, "", None, "123"), (6, None, None, None), (6, None, None, None), (7, "9", "none", None)]
    got = resolve_identities(spark.createDataFrame(rows, "record_id bigint, customer_id string, email string, phone string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 4, 1), (2, 1, 4, 1), (3, 1, 4, 1), (4, 1, 4, 1), (5, 5, 1, 0), (6, 6, 1, 0), (7, 7, 1, 1)]


def test_merged_history_has_one_current_version_and_repeats(spark, sf001):
    merged = profiles.scd2_merge(spark, sf001).cache()
    open_ones = merged.where("is_current").groupBy("customer_id").count()
    assert open_ones.where("count <> 1").count() == 0
    assert open_ones.count() == merged.select("customer_id").distinct().count()
    snapshot = profiles.P.latest_addresses(tables(spark, sf001)("customer_records"))
    again = profiles.P.scd2_merge(merged, snapshot, F.col("updated_at")).select(merged.columns)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_two_source_runs_equal_one(spark, sf001):
    got = profiles.profile_store_merge(spark, sf001).cache()
    people = profiles.profiles(spark, sf001).select("external_id", "email", "phone", "first_name", "last_name")
    assert got.select(people.columns).exceptAll(people).count() == 0 and got.count() == people.count()
    held = got.select("external_id", F.explode("attributes").alias("a")).select(
        "external_id", "a.attribute_name", "a.attribute_value", "a.attribute_type")
    whole = profiles.attributes(spark, sf001).select(held.columns)
    assert held.exceptAll(whole).count() == 0 and whole.exceptAll(held).count() == 0
    first = dict(duck(sf001).sql(
        "SELECT trim(customer_id), CASE WHEN min(updated_at) < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 ELSE 2 END "
        "FROM customer_records WHERE trim(customer_id) NOT IN ('', '0') GROUP BY 1").fetchall())
    assert {r.external_id: r.created_by for r in got.collect()} == first


def test_declared_mart_tests_report_each_fault(spark, sf001):
    report = quality.mart_tests(spark, sf001)
    assert report.count() == 18
    scores = spark.createDataFrame([(1, 1.5, "healthy"), (1, 0.5, "odd")], "customer_id bigint, churn_score double, priority string")
    declared = {"latest_insight": quality.MART_TESTS["latest_insight"]}
    found = {k.split()[2]: v.count() for k, v in quality.mart_checks({"latest_insight": scores}, declared).items()}
    assert found == {"not_null": 0, "unique": 1, "accepted_range": 1, "accepted_values": 1}
