"""What happens when deliveries fail, runs repeat, tests pass, and values are extreme."""

import pytest
from pyspark.sql import functions as F
from reachline.operators import customers, reshape
from reachline.operators.common import with_position
from reachline.plans import marts, quality
from reachline.plans.profiles import profiles
from reachline.session import new_work_dir
from reachline.sources.tables import tables


def test_positions_of_many_distinct_values(spark):
    df = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"))
    got = with_position(df, [F.col("v").asc()])
    values = [r.v for r in got.orderBy("position").collect()]
    assert values == sorted(values)
    assert got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, 300_000, 300_000)


def test_checks_that_all_pass(spark):
    out = new_work_dir(spark, "checks")
    report = quality.run_checks(spark, {"none": spark.range(0), "nothing": spark.range(0)}, out)
    assert {(r.check_name, r.failures, r.status) for r in report.collect()} == {("none", 0, "pass"), ("nothing", 0, "pass")}
    assert spark.read.parquet(f"{out}/run").first().status == "passed"


def test_bad_mart_build_keeps_the_previous_marts(spark, sf0001):
    t, store = tables(spark, sf0001), new_work_dir(spark, "marts")
    known = profiles(spark, sf0001)
    marts.build_marts(spark, t, known, store)
    before = marts.read_mart(spark, store, "latest_insight").count()
    # An invented response with a churn score beyond its range.
    bad = t("insight_responses").where("response_kind = 'profile_analysis' and customer_id is not null").limit(1) \
        .withColumn("response", F.lit('{"churn_risk": {"score": 1.5, "level": "high"}}')) \
        .withColumn("created_at", F.lit("2030-01-01").cast("timestamp"))
    with pytest.raises(RuntimeError, match="churn"):
        marts.build_marts(spark, lambda n: t(n).unionByName(bad) if n == "insight_responses" else t(n), known, store)
    assert marts.read_mart(spark, store, "latest_insight").count() == before


def test_names_are_redacted_in_any_case(spark):
    """Invented tickets that name a customer in several ways."""
    names = customers.known_name_tokens(spark.createDataFrame([("Ann", "Fenwick"), ("Q", None)], "first_name string, last_name string"))
    texts = spark.createDataFrame([(1, "FENWICK met fenwick and Q, not q or Fenwicks")], "id int, notes string")
    out = customers.redact_text(texts, "id", "notes", names).first()
    assert out.redacted_text == "<PERSON> met <PERSON> and <PERSON>, not q or Fenwicks" and out.names_found == 3
