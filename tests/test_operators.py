"""Hand-made cases for the operators: NULLs, ties, boundaries and laws."""

import datetime as dt

import numpy as np
import pytest

from pyspark.sql import Row, functions as F

from reachline.functions import parse_date_any, phone_delivery, title_case
from reachline.operators import audiences as A
from reachline.operators import metrics as M
from reachline.operators import profiles as P
from reachline.operators import quality as Q
from reachline.operators import reshape as R
from reachline.operators.customers import haversine_mi


def test_title_case_follows_python(spark):
    names = ["o'darragh", "van der berg", "ana-lucía", "ÉLODIE", "x2y"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got == [n.title() for n in names]


def test_date_layouts_in_order(spark):
    df = spark.createDataFrame([("2020-9-17",), ("2021/06/08",), ("2021/06/28",), ("11/13/2021",),
                                ("13/11/2021",), ("2020-03-14 1:2:3",), ("31/02/1991",), ("N/A",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date_any("s")).collect()]
    assert got == [dt.date(2020, 9, 17), dt.date(2021, 8, 6), dt.date(2021, 6, 28), dt.date(2021, 11, 13),
                   dt.date(2021, 11, 13), dt.date(2020, 3, 14), None, None, None]


def test_phone_delivery_form(spark):
    df = spark.createDataFrame([("(555) 190-7919",), ("+44 20 7946 0958",), ("n/a",), (None,)], "p string")
    assert [r[0] for r in df.select(phone_delivery("p")).collect()] == ["+15551907919", "+442079460958", None, None]


def _wide(spark):
    # Made-up customers for the filter tests.
    return spark.createDataFrame([
        Row(customer_id=1, tier="gold", rev=2500.0, sms=True, email=False, mail="A@EXAMPLE.COM"),
        Row(customer_id=2, tier=None, rev=100.0, sms=False, email=True, mail="b_x@mail.test"),
        Row(customer_id=3, tier="silver", rev=400.0, sms=False, email=True, mail=None),
        Row(customer_id=4, tier="bronze", rev=None, sms=True, email=None, mail="c%d@example.com"),
    ])


def test_left_to_right_connectors(spark):
    w = _wide(spark)
    p = A.fold_filters([F.col("sms"), F.col("email"), F.col("rev") >= 300], ["OR", "AND"])
    assert sorted(r[0] for r in w.where(A.strictly_true(p)).select("customer_id").collect()) == [1, 3]


def test_view_filters_nulls_and_literals(spark):
    w = _wide(spark)
    ids = lambda p: sorted(r[0] for r in w.where(A.strictly_true(p)).select("customer_id").collect())
    assert ids(A.view_filter("tier", "notEquals", ["bronze", "silver"])) == [1, 2]
    assert ids(A.view_filter("mail", "notContains", ["example"])) == [2, 3]
    assert ids(A.view_filter("mail", "endsWith", ["@example.com"])) == [1, 4]
    assert ids(A.view_filter("mail", "contains", ["%"])) == [4]
    assert ids(A.view_filter("mail", "contains", ["_"])) == [2]


def test_rule_text_keeps_wildcards(spark):
    w = _wide(spark)
    # '_' stands for any one character, so '_x' also matches 'ex' in 'EXAMPLE'.
    p = A.rule_predicate(F.col("mail"), "contains", "_x")
    assert sorted(r[0] for r in w.where(A.strictly_true(p)).select("customer_id").collect()) == [1, 2, 4]
    p = A.rule_predicate(F.col("mail"), "contains", "b_x")
    assert sorted(r[0] for r in w.where(A.strictly_true(p)).select("customer_id").collect()) == [2]


def test_waterfall_partitions_population(spark):
    w = _wide(spark)
    out = A.audience_waterfall(w, [("vip", F.col("rev") >= 2000), ("email", F.col("email"))], "other")
    rows = {r["customer_id"]: r["stage"] for r in out.collect()}
    assert rows == {1: "vip", 2: "email", 3: "email", 4: "other"}


def test_funnel_never_rises(spark):
    w = _wide(spark)
    out = A.audience_funnel(w, [F.col("email"), F.col("rev") >= 200, F.col("tier").isNotNull()])
    sizes = [r["audience_size"] for r in out.orderBy("step").collect()]
    assert sizes == [2, 1, 1] and sizes == sorted(sizes, reverse=True)


def test_preview_counts_all_and_samples_few(spark):
    w = _wide(spark)
    out = A.audience_preview(w, F.col("customer_id") > 0, sample_size=2).collect()
    assert [r["customer_id"] for r in out] == [1, 2] and {r["audience_size"] for r in out} == {4}


def test_rollup_slices_equal_direct(spark):
    w = spark.createDataFrame([
        Row(loyalty_tier=t, preferred_channel=c, omni_geo_segment=g, email_subscribed=e, sms_subscribed=s,
            push_enabled=False, email_hard_bounce=False, orders_last_52_weeks=o, revenue_last_52_weeks=float(o) * 10,
            total_orders_l3y=o + 1, total_revenue_l3y=float(o) * 20)
        for t, c, g, e, s, o in [("gold", "email", "Domestic", True, False, 2), (None, "none", "Unknown", False, True, 0),
                                 ("gold", "sms", "Both", False, True, 5), (None, "email", "Domestic", True, True, 1)]
    ]).withColumn("revenue_last_52_weeks", F.col("revenue_last_52_weeks").cast("decimal(18,2)")) \
        .withColumn("total_revenue_l3y", F.col("total_revenue_l3y").cast("decimal(18,2)"))
    stored = M.marketing_rollup(w)
    sliced = {r["loyalty_tier"]: (r["customers"], r["orders_last_52_weeks"])
              for r in M.rollup_slice(stored, ["loyalty_tier"]).collect()}
    direct = {r["loyalty_tier"]: (r["c"], r["o"]) for r in
              w.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("c"), F.sum("orders_last_52_weeks").alias("o"))
              .collect()}
    assert sliced == direct


def _records(spark, rows):
    schema = "record_id bigint, customer_id string, email string, phone string, first_name string, " \
             "last_name string, updated_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_profile_merge_is_order_free_and_idempotent(spark):
    t = dt.datetime
    # Made-up source records: a late, older record must not overwrite the newer email.
    first = _records(spark, [(1, " 7 ", "new@x.test", "", "Ann", None, t(2024, 5, 1)),
                             (2, "0", "zero@x.test", None, None, None, t(2024, 5, 1))])
    late = _records(spark, [(3, "7", "old@x.test", "555", None, "Lee", t(2023, 1, 1)),
                            (1, " 7 ", "new@x.test", "", "Ann", None, t(2024, 5, 1))])
    log1, prof1, _ = P.merge_profiles(None, None, first, "2025-07-01 00:00:00")
    log1, prof1 = log1.cache(), prof1.cache()
    log2, prof2, counts = P.merge_profiles(prof1, log1, late, "2025-07-01 00:00:00")
    rows = prof2.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.external_id, r.email, r.phone, r.first_name, r.last_name, r.records) == ("7", "new@x.test", "555",
                                                                                      "Ann", "Lee", 2)
    assert counts.collect()[0].asDict() == {"created": 0, "updated": 1}
    batch = P.upsert_profiles(first.unionByName(late), "2025-07-01 00:00:00").collect()
    assert [x.asDict() for x in batch] == [r.asDict()]
    _, prof3, _ = P.merge_profiles(prof2, log2, late, "2025-07-01 00:00:00")
    assert [x.asDict() for x in prof3.collect()] == [r.asDict()]


def test_scd2_merge_closes_changed_and_keeps_absent(spark):
    t = dt.datetime
    hist = spark.createDataFrame([
        ("a", 1, "1 Main", "X", None, "US", t(2024, 1, 1), t(9999, 12, 31), True),
        ("b", 1, "2 Oak", "Y", None, "US", t(2024, 1, 1), t(9999, 12, 31), True),
    ], "customer_id string, version int, address string, city string, state string, country string, "
       "effective_from timestamp, effective_to timestamp, is_current boolean")
    snap = spark.createDataFrame([("a", "9 Elm", "X", None, "US"), ("c", "3 Pine", "Z", None, "CA")],
                                 "customer_id string, address string, city string, state string, country string")
    out = P.scd2_merge(hist, snap, "2025-01-01 00:00:00")
    got = sorted((r.customer_id, r.version, r.address, r.is_current, r.effective_to.year) for r in out.collect())
    assert got == [("a", 1, "1 Main", False, 2025), ("a", 2, "9 Elm", True, 9999), ("b", 1, "2 Oak", True, 9999),
                   ("c", 1, "3 Pine", True, 9999)]
    assert Q.check_exclusive_ranges(out, "effective_from", "effective_to", ["customer_id"]).count() == 0


def test_vendored_golden_values(spark):
    keys = R.assign_surrogate_keys(spark.createDataFrame([("a", None, "c")], "x string, y string, z string"),
                                   ["x", "y", "z"], null_token="_dbt_utils_surrogate_key_null_")
    assert keys.collect()[0].surrogate_key == "4f32a73dc87b7bbb7a654d8898d58c7e"
    amounts = spark.createDataFrame([(float(v),) for v in [100000, 200000, 300000, 350000, 400000, 450000, 500000,
                                                    600000]], "v double")
    buckets = [r[0] for r in amounts.select(F.width_bucket("v", F.lit(200000.0), F.lit(600000.0), F.lit(4)))
               .collect()]
    assert buckets == [0, 1, 2, 2, 3, 3, 4, 5]
    assert R.calendar_spine(spark, "2018-01-01", "2018-01-10").count() == 9
    km = spark.range(1).select((haversine_mi(F.lit(48.864716), F.lit(2.349014), F.lit(52.379189),
                                             F.lit(4.899431)) * 1.60934).alias("km")).collect()[0].km
    assert round(km) == 430


def test_checks_find_planted_defects(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, None, "b"), (2, 500, None)], "k int, q int, s string")
    assert Q.check_unique(df, ["k"]).collect()[0].occurrences == 2
    assert Q.check_range(df, "q", 1, 100).count() == 1
    assert Q.check_not_null(df, ["q", "s"]).count() == 2
    assert Q.check_values(df, "s", accepted=["a"]).collect()[0].value == "b"


def test_snapshot_scan_parses_times_and_flags(spark, tmp_path):
    from reachline.sources.files import scan_snapshot
    path = tmp_path / "orders.csv"
    # Made-up snapshot rows with an unreadable time and an unknown flag.
    path.write_text("order_id,processed_at,test\n1,2026-05-01 10:00:00,TRUE\n2,not a time,no\n3,,maybe\n")
    rows = scan_snapshot(spark, str(path), ts_cols=["processed_at"], bool_cols=["test"]).collect()
    assert [r.test for r in rows] == [True, False, None]
    assert rows[0].processed_at == dt.datetime(2026, 5, 1, 10, 0) and rows[1].processed_at is None


def test_campaign_kpis_on_small_snapshot(spark):
    t = dt.datetime
    tx = "array<struct<transaction_id:bigint,kind:string,status:string,test:boolean,processed_at:timestamp>>"
    # Made-up orders: a test order, a cancelled one, an unpaid one and a guest order.
    orders = spark.createDataFrame([
        (1, 10, t(2026, 5, 1, 9), None, False, "paid", 100.0, [(1, "sale", "success", False, t(2026, 4, 1))]),
        (2, 11, t(2026, 5, 2, 9), None, None, "authorized", 200.5, [(2, "capture", "success", None, None),
                                                                 (3, "refund", "success", False, None)]),
        (3, None, t(2026, 5, 3, 9), None, False, "partially_paid", 95.0, []),
        (4, 12, t(2026, 5, 3, 9), None, True, "paid", 50.0, None),
        (5, 13, t(2026, 5, 4, 9), t(2026, 5, 5), False, "paid", 70.0, None),
        (6, 10, t(2026, 4, 20, 9), None, False, "pending", 10.0, None),
    ], f"order_id bigint, customer_id bigint, processed_at timestamp, cancelled_at timestamp, test boolean, "
       f"financial_status string, total_price_usd double, transactions {tx}")
    lines = spark.createDataFrame([(1, 2), (1, 1), (2, 3), (3, 1), (4, 9)], "order_id bigint, quantity bigint")
    r = M.campaign_kpis(orders, lines, "2026-05-01 00:00:00", "2026-05-08 00:00:00").collect()[0]
    assert (r.purchasing_customers, r.orders, round(r.gmv, 2), round(r.aov, 2)) == (3, 3, 395.5, 131.83)
    assert (r.new_customers, r.lines, r.units, r.transactions) == (2, 4, 7, 2)


def test_export_pivots_attribute_names(spark):
    from reachline.operators.segments import export_audience_rows
    # Made-up profiles and attribute rows.
    p = spark.createDataFrame([("1", "a@x.test", None, "A", "B"), ("2", "b@x.test", None, "C", "D")],
                              "external_id string, email string, phone string, first_name string, last_name string")
    a = spark.createDataFrame([("1", "tier", "gold", None), ("1", "city", "Oslo", None)],
                              "external_id string, attribute_name string, attribute_value string, updated_at timestamp")
    out = export_audience_rows(p.where("external_id = '1'").select("external_id"), p, a)
    assert out.columns == ["external_id", "email", "phone", "first_name", "last_name", "city", "tier"]
    assert [tuple(r) for r in out.collect()] == [("1", "a@x.test", None, "A", "B", "Oslo", "gold")]


def test_global_position_matches_a_full_sort(spark):
    from reachline.operators.common import with_position
    df = spark.range(0, 20000, numPartitions=7).select((F.col("id") * 7919 % 20011).alias("v"))
    rows = with_position(df, [F.col("v").desc()]).select("v", "position").collect()
    expected = {v: i + 1 for i, v in enumerate(sorted((r.v for r in rows), reverse=True))}
    assert len(rows) == 20000 and all(expected[r.v] == r.position for r in rows)


def _history_by_hand(rows):
    """Brute-force type 2 history: rows are (key, record_id, updated_at, address, city, state, country)."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        versions = []
        prev = None
        for r in rs:
            vals = r[3:]
            if prev is None or vals != prev:
                versions.append([vals, r[2]])
            prev = vals
        for i, (vals, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else dt.datetime(9999, 12, 31)
            out.append((key, i + 1, *vals, start, end, i + 1 == len(versions)))
    return sorted(out, key=repr)


def test_history_spreads_a_hot_key_and_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    rid = 0
    # Made-up change log: one key with most of the rows, others with a few.
    for key, n in [("7", 40000)] + [(str(k), rnd.randint(1, 4)) for k in range(100, 400)]:
        for _ in range(n):
            rid += 1
            city = rnd.choice(["Oslo", "Lima", None]) if key == "7" else rnd.choice(["A", "B"])
            rows.append((key, rid, base + dt.timedelta(minutes=rnd.randint(0, 10 ** 6)), "1 Main", city, None, "NO"))
    df = spark.createDataFrame(
        [(r[1], r[0], r[2], r[3], r[4], r[5], r[6]) for r in rows],
        "record_id bigint, customer_id string, updated_at timestamp, address string, city string, state string, "
        "country string")
    got = P.scd2_history(df, partitions=16).collect()
    got = sorted((r.customer_id, r.version, r.address, r.city, r.state, r.country, r.effective_from,
                  r.effective_to, r.is_current) for r in got)
    assert sorted(got, key=repr) == _history_by_hand(rows)


def test_snapshot_merge_into_stored_history(spark, tmp_path):
    from reachline.plans.profiles import merge_address_snapshot
    from reachline.sources.versions import read_current, write_version
    t = dt.datetime
    base = f"{tmp_path}/history"
    hist = spark.createDataFrame([("a", 1, "1 Main", "X", None, "US", t(2024, 1, 1), t(9999, 12, 31), True)],
                                 "customer_id string, version int, address string, city string, state string, "
                                 "country string, effective_from timestamp, effective_to timestamp, is_current boolean")
    write_version(hist, base)
    snap = spark.createDataFrame([("a", "2 Oak", "X", None, "US")],
                                 "customer_id string, address string, city string, state string, country string")
    merge_address_snapshot(spark, base, snap, "2025-01-01 00:00:00")
    rows = sorted((r.version, r.address, r.is_current) for r in read_current(spark, base).collect())
    assert rows == [(1, "1 Main", False), (2, "2 Oak", True)]


def test_range_check_gap_rules(spark):
    t = dt.datetime
    # Made-up ranges per key: a gap for key a, touching ranges for b, an overlap for c.
    df = spark.createDataFrame([
        ("a", t(2024, 1, 1), t(2024, 2, 1)), ("a", t(2024, 3, 1), t(2024, 4, 1)),
        ("b", t(2024, 1, 1), t(2024, 2, 1)), ("b", t(2024, 2, 1), t(2024, 3, 1)),
        ("c", t(2024, 1, 1), t(2024, 3, 1)), ("c", t(2024, 2, 1), t(2024, 4, 1)),
        ("d", None, t(2024, 1, 1)), ("d", t(2024, 5, 1), t(2024, 4, 1)),
    ], "k string, lo timestamp, hi timestamp")
    reasons = lambda gaps: sorted((r.k, r.reason) for r in
                                  Q.check_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps).collect())
    assert reasons("allowed") == [("c", "overlap"), ("d", "inverted"), ("d", "null")]
    assert reasons("not_allowed") == [("a", "gap"), ("c", "overlap"), ("d", "inverted"), ("d", "null")]
    assert reasons("required") == [("b", "no_gap"), ("c", "overlap"), ("d", "inverted"), ("d", "null")]


def test_row_count_modes_and_rejected_values(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",)], "g string")
    equal = sorted(tuple(r) for r in Q.check_row_counts(a, b, F.col("g"), F.col("g"), group_name="g").collect())
    assert equal == [("x", 2, 1), ("y", 1, 0), ("z", 0, 1)]
    fewer = sorted(tuple(r) for r in Q.check_row_counts(a, b, F.col("g"), F.col("g"), mode="fewer",
                                                          group_name="g").collect())
    assert fewer == [("x", 2, 1), ("y", 1, 0)]
    assert [r.value for r in Q.check_values(a, "g", rejected=["y"]).collect()] == ["y"]
    assert Q.check_recency(spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "t timestamp"), "t",
                           "2025-07-01 00:00:00", 30).count() == 1


def test_rule_audience_with_or_and_missing_attributes(spark):
    # Made-up profiles and attribute rows.
    prof = spark.createDataFrame([("1", "a@x.org"), ("2", "b@y.com"), ("3", "c@x.org")],
                                 "external_id string, email string")
    attrs = spark.createDataFrame([("2", "tier", "gold"), ("3", "tier", "silver")],
                                  "external_id string, attribute_name string, attribute_value string")
    rules = [{"field": "email", "operator": "ends_with", "value": "@x.org"},
             {"field": "tier", "operator": "equals", "value": "gold"}]
    ids = lambda logic: sorted(r.external_id for r in A.audience_rules(prof, attrs, rules, logic).collect())
    assert ids("AND") == [] and ids("OR") == ["1", "2", "3"]
    not_gold = [{"field": "tier", "operator": "not_equals", "value": "gold"}]
    assert sorted(r.external_id for r in A.audience_rules(prof, attrs, not_gold).collect()) == ["3"]
    assert A.audience_rules(prof, attrs, []).count() == 3


def test_calendar_per_key_and_overlap_subset(spark):
    keys = spark.createDataFrame([("s1",), ("s2",)], "store string")
    days = R.calendar_per_key(keys, "2025-06-01", "2025-06-04").collect()
    assert sorted((r.store, r.day.day) for r in days) == [("s1", 1), ("s1", 2), ("s1", 3), ("s2", 1), ("s2", 2),
                                                          ("s2", 3)]
    from reachline.operators.segments import audience_overlap
    m = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (1, 11), (2, 11)], "segment_id int, customer_id bigint")
    pairs = {(r.seg_a, r.seg_b): r.intersection for r in audience_overlap(m, [1, 2]).collect()}
    assert pairs == {(1, 2): 2}
    full = {(r.seg_a, r.seg_b): (r.intersection, round(r.jaccard, 3)) for r in audience_overlap(m).collect()}
    assert full == {(1, 2): (2, 1.0), (1, 3): (1, 0.5), (2, 3): (1, 0.5)}


def test_date_rules_compare_days(spark):
    t = dt.datetime
    df = spark.createDataFrame([(1, t(2024, 3, 1, 23, 59)), (2, t(2024, 3, 2, 0, 0)), (3, None)], "k int, ts timestamp")
    ids = lambda p: sorted(r.k for r in df.where(A.strictly_true(p)).collect())
    assert ids(A.rule_predicate(F.col("ts"), "equals", "2024-03-01", date=True)) == [1]
    assert ids(A.rule_predicate(F.col("ts"), "between", "2024-03-01", "2024-03-02", date=True)) == [1, 2]
    assert ids(A.rule_predicate(F.col("ts"), "last_n_days", 1, as_of="2024-03-02 12:00:00", bounded=True)) == [1, 2]
    assert ids(A.rule_predicate(F.col("ts"), "next_n_days", 1, as_of="2024-03-01 12:00:00", bounded=True)) == [1, 2]
    assert ids(A.rule_predicate(F.col("ts"), "before", "2024-03-02 00:00:00")) == [1]
    with pytest.raises(ValueError):
        A.rule_predicate(F.col("ts"), "is_on_fire")


def test_records_of_one_person_are_linked_despite_typos(spark):
    """Invented people; the second file has swapped letters and changed contacts."""
    from reachline.operators.linkage import link_records
    rng = np.random.default_rng(5)
    first, last = ["Ana", "Bo", "Chidi", "Dora", "Emil", "Farah", "Gus"], ["Ashdown", "Bright", "Castell", "Dunmore", "Ellery"]
    schema = "id string, first_name string, last_name string, email string, phone string, dob string, city string"
    rows = [(str(i), first[rng.integers(7)], last[rng.integers(5)], f"p{i}@x.test", f"555{i:07d}",
             f"19{rng.integers(40, 99)}-{rng.integers(1, 13):02d}-{rng.integers(1, 29):02d}", "Tarn") for i in range(400)]
    rows += [("shared", "Test", "User", "t@x.test", "5550000000", "1900-01-01", None)] * 3 + [("none", None, None, None, None, None, None)]
    copies = [("c" + r[0], r[1], r[2][0] + r[2][2] + r[2][1] + r[2][3:], None, r[4] if int(r[0]) % 2 else None, r[5], r[6])
              for r in rows[:400]]
    copies += [("new", "Zoe", "Nobody", "z@x.test", "5559999999", "1950-05-05", "Tarn"), ("cnone", *[None] * 6)]
    found = link_records(spark.createDataFrame(rows[:300] + rows[400:], schema), spark.createDataFrame(copies, schema), "id").collect()
    assert len(found) == len(copies)
    linked = {r.id: r.matched_id for r in found if r.matched_id}
    assert all(k == "c" + v for k, v in linked.items()) and len(linked) > 285
    assert all(r.probability is None or 0.8 <= r.probability <= 1 for r in found)
    empty = spark.createDataFrame([], schema)
    assert link_records(empty, spark.createDataFrame(copies, schema), "id").where("matched_id is null").count() == len(copies)
    assert link_records(spark.createDataFrame(rows, schema), empty, "id").count() == 0


def test_last_attribute_values_survive_odd_records(spark):
    # Made-up records: copies, a late older one, rejected keys, blank and missing values.
    rows = [(1, " 7 ", "Oslo", 1.5, "2024-01-01"), (2, "7", None, 2e-5, "2024-01-03"), (2, "7", None, 2e-5, "2024-01-03"),
            (3, "7", "", None, "2024-01-02"), (4, "8", "Rome", None, "2024-01-01"), (5, "8", "Bari", None, "2024-01-01"),
            (6, "0", "Lima", 1.0, "2024-01-01"), (7, None, "Lima", 1.0, "2024-01-01"), (8, "9", None, None, "2024-01-01")]
    records = spark.createDataFrame(rows, "record_id long, customer_id string, city string, latitude double, day string") \
        .withColumn("updated_at", F.to_timestamp("day"))
    out = P.upsert_attributes(records, 3)
    got = {(r.external_id, r.attribute_name): (r.attribute_value, r.attribute_type, r.source_connection_id, r.updated_at.day)
           for r in out.collect()}
    assert got == {("7", "city"): ("", "string", 3, 2), ("7", "latitude"): ("0.00002", "number", 3, 3),
                   ("8", "city"): ("Bari", "string", 3, 1)} and out.count() == 3
