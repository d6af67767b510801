"""Gold-layer and audience queries against reference SQL run by DuckDB."""

import pytest

from compare import assert_same
from reachline.plans import audiences, gold, gold_sql

CASES = {
    "order_line_fact": (gold.order_line_fact, gold_sql.ORDER_LINE_FACT_SQL),
    "rfm_fact": (gold.rfm_fact, gold_sql.RFM_FACT_SQL),
    "contact_preferences": (gold.contact_preferences, gold_sql.CONTACT_PREFERENCES_SQL),
    "geo_segment": (gold.geo_segment, gold_sql.GEO_SEGMENT_SQL),
    "promo_participation": (gold.promo_participation, gold_sql.PROMO_PARTICIPATION_SQL),
    "order_cadence": (gold.order_cadence, gold_sql.ORDER_CADENCE_SQL),
    "customer_gold_build": (gold.customer_gold_build, gold_sql.CUSTOMER_GOLD_BUILD_SQL),
    "audience_top_n": (audiences.audience_top_n, gold_sql.AUDIENCE_TOP_N_SQL),
    "audience_preview": (audiences.audience_preview, gold_sql.AUDIENCE_PREVIEW_SQL),
    "audience_extract": (audiences.audience_extract, gold_sql.AUDIENCE_EXTRACT_SQL),
    "audience_funnel": (audiences.audience_funnel, gold_sql.AUDIENCE_FUNNEL_SQL),
    "audience_waterfall": (audiences.audience_waterfall, gold_sql.AUDIENCE_WATERFALL_SQL),
    "audience_mixed_logic": (audiences.audience_mixed_logic, gold_sql.AUDIENCE_MIXED_LOGIC_SQL),
    "view_filter_values": (audiences.view_filter_values, gold_sql.VIEW_FILTER_VALUES_SQL),
    "view_filter_text": (audiences.view_filter_text, gold_sql.VIEW_FILTER_TEXT_SQL),
    "view_filter_time": (audiences.view_filter_time, gold_sql.VIEW_FILTER_TIME_SQL),
    "marketing_rollup": (audiences.marketing_rollup, gold_sql.MARKETING_ROLLUP_SQL),
    "channel_reachability": (audiences.channel_reachability, gold_sql.CHANNEL_REACHABILITY_SQL),
    "revenue_breakdown": (audiences.revenue_breakdown, gold_sql.REVENUE_BREAKDOWN_SQL),
    "metric_query": (audiences.metric_query, gold_sql.METRIC_QUERY_SQL),
    "customer_order_metrics": (audiences.customer_order_metrics, gold_sql.CUSTOMER_ORDER_METRICS_SQL),
    "monthly_trends": (audiences.monthly_trends, gold_sql.MONTHLY_TRENDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


def test_flagship_on_odd_rows(spark, data_dir):
    import os
    odd = os.path.join(data_dir, "odd")
    assert_same(audiences.audience_top_n(spark, odd), odd, gold_sql.AUDIENCE_TOP_N_SQL)
    assert_same(gold.customer_gold_build(spark, odd), odd, gold_sql.CUSTOMER_GOLD_BUILD_SQL)
