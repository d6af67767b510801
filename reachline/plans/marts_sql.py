"""Reference SQL (DuckDB dialect) for the mart, insight and scoring queries,
written from their definitions and used by the tests."""

from reachline.plans.gold_sql import OLF_CTE, RFM_CTE
from reachline.plans.profiles_sql import PROFILES_CTE

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

PIVOT_CTE = f"""
staged AS (
  SELECT customer_id, lower(trim(attribute_name)) AS n, nullif(trim(attribute_value), '') AS v FROM customer_attributes
),
attr_pivot AS (
  SELECT customer_id,
    max(v) FILTER (WHERE n = 'loyalty_tier') AS loyalty_tier,
    max(v) FILTER (WHERE n = 'home_city') AS home_city,
    max(v) FILTER (WHERE n = 'favorite_category') AS favorite_category,
    max(v) FILTER (WHERE n = 'preferred_store') AS preferred_store,
    max(TRY_CAST(v AS DOUBLE)) FILTER (WHERE n = 'lifetime_value' AND regexp_matches(v, '{PLAIN_NUMBER}')) AS lifetime_value,
    max(TRY_CAST(v AS DOUBLE)) FILTER (WHERE n = 'ltv' AND regexp_matches(v, '{PLAIN_NUMBER}')) AS ltv,
    max(TRY_CAST(v AS DOUBLE)) FILTER (WHERE n = 'total_orders' AND regexp_matches(v, '{PLAIN_NUMBER}')) AS total_orders,
    max(TRY_CAST(v AS DOUBLE)) FILTER (WHERE n = 'birthday_month' AND regexp_matches(v, '{PLAIN_NUMBER}')) AS birthday_month
  FROM staged GROUP BY customer_id
)"""

ATTRIBUTE_PIVOT_SQL = f"WITH {PIVOT_CTE} SELECT * FROM attr_pivot"

P360_CTE = f"""
{PROFILES_CTE}, {PIVOT_CTE},
ev AS (SELECT customer_id, count(DISTINCT event_id) AS event_count, max(occurred_at) AS last_event_at
       FROM web_events WHERE customer_id IS NOT NULL GROUP BY 1),
p360 AS (
  SELECT CAST(p.external_id AS BIGINT) AS customer_id, p.external_id, p.email,
    trim(concat_ws(' ', p.first_name, p.last_name)) AS full_name, v.loyalty_tier, v.home_city,
    COALESCE(v.lifetime_value, 0) AS lifetime_value, COALESCE(v.total_orders, 0) AS total_orders,
    COALESCE(ev.event_count, 0) AS event_count, ev.last_event_at
  FROM profiles p
  LEFT JOIN attr_pivot v ON v.customer_id = TRY_CAST(p.external_id AS BIGINT)
  LEFT JOIN ev ON ev.customer_id = TRY_CAST(p.external_id AS BIGINT)
  WHERE regexp_full_match(p.external_id, '[0-9]+') AND TRY_CAST(p.external_id AS BIGINT) > 0
)"""

PROFILE_360_SQL = f"WITH {P360_CTE} SELECT * FROM p360"

ACTIVATION_MARTS_BUILD_SQL = PROFILE_360_SQL

SEGMENT_HEALTH_SQL = f"""
WITH {P360_CTE},
m AS (SELECT DISTINCT segment_id, customer_id FROM segment_members),
act AS (SELECT DISTINCT customer_id FROM web_events WHERE customer_id IS NOT NULL
        AND occurred_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 30 DAY
        AND occurred_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
per AS (SELECT m.segment_id, count(*) AS members, avg(p.lifetime_value) AS avg_lifetime_value,
               count(act.customer_id) AS active_30d
        FROM m LEFT JOIN p360 p USING (customer_id) LEFT JOIN act USING (customer_id) GROUP BY 1),
last AS (SELECT segment_id, max(computed_at) AS last_computed_at FROM segment_members GROUP BY 1)
SELECT d.segment_id, d.name, d.status, COALESCE(per.members, 0) AS members, last.last_computed_at,
       per.avg_lifetime_value, COALESCE(per.active_30d, 0) AS active_30d
FROM audience_defs d LEFT JOIN per USING (segment_id) LEFT JOIN last USING (segment_id)
"""

INSIGHTS_CTE = """
insights AS (
  SELECT response_id, run_id, customer_id, external_id, response_kind AS insight_kind,
    json_extract_string(response, '$.summary') AS summary,
    CASE WHEN response_kind = 'profile_analysis'
         THEN TRY_CAST(trim(json_extract_string(response, '$.churn_risk.score')) AS DOUBLE) END AS churn_score,
    CASE WHEN response_kind = 'profile_analysis' THEN json_extract_string(response, '$.churn_risk.level') END AS churn_level,
    CASE WHEN response_kind = 'profile_analysis'
         THEN TRY_CAST(trim(json_extract_string(response, '$.engagement_score')) AS DOUBLE) END AS engagement_score,
    CASE WHEN response_kind = 'profile_analysis' THEN json_extract_string(response, '$.customer_segment') END
      AS customer_segment,
    CASE WHEN response_kind = 'profile_analysis'
         THEN COALESCE(CAST(json_extract(response, '$.next_best_actions') AS VARCHAR), '[]') END AS next_best_actions_json,
    created_at
  FROM insight_responses
  WHERE response_kind IN ('profile_analysis', 'summary') AND json_valid(response) AND json_type(response) = 'OBJECT'
)"""

INSIGHTS_INGEST_SQL = f"WITH {INSIGHTS_CTE} SELECT * FROM insights"

LATEST_INSIGHT_SQL = f"""
WITH {INSIGHTS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, run_id, response_id) AS rn
      FROM insights WHERE insight_kind = 'profile_analysis' AND customer_id IS NOT NULL)
SELECT customer_id, response_id, run_id, churn_score, churn_level, engagement_score, created_at,
  CASE WHEN churn_score >= 0.6 THEN 'priority_followup' WHEN churn_score >= 0.2 THEN 'monitor' ELSE 'healthy' END
    AS priority
FROM r WHERE rn = 1
"""

WRITEBACK_CTE = f"""
{INSIGHTS_CTE},
cands AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, run_id, response_id) AS rn
    FROM insights WHERE insight_kind = 'profile_analysis' AND customer_id IS NOT NULL
      AND churn_level = 'high' AND churn_score BETWEEN 0.3 AND 1.0) WHERE rn = 1
)"""

WRITEBACK_CANDIDATES_SQL = f"""
WITH {WRITEBACK_CTE}
SELECT customer_id, response_id, run_id, churn_score, churn_level, created_at FROM cands
"""

WRITEBACK_RUN_SQL = f"""
WITH {WRITEBACK_CTE}
SELECT customer_id, 'churn_risk_score' AS attribute_name,
  regexp_replace(regexp_replace(printf('%.4f', churn_score), '0+$', ''), '\\.$', '') AS attribute_value,
  'number' AS attribute_type,
  CASE WHEN customer_id IN (SELECT customer_id FROM customer_attributes WHERE attribute_name = 'churn_risk_score')
       THEN 'update' ELSE 'insert' END AS action
FROM cands
"""

RECS_CTE = """
recs AS (
  SELECT r.response_id, CAST(i.idx - 1 AS BIGINT) AS recommendation_index, r.run_id, r.goal,
    json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.estimated_size') AS estimated_size,
    json_extract_string(e, '$.priority') AS priority, CAST(json_extract(e, '$.segment') AS VARCHAR) AS segment_json,
    CAST(e AS VARCHAR) AS payload_json, r.created_at
  FROM insight_responses r,
       LATERAL (SELECT unnest(CAST(json_extract(r.response, '$[*]') AS JSON[])) AS e,
                       generate_subscripts(CAST(json_extract(r.response, '$[*]') AS JSON[]), 1) AS idx) i
  WHERE r.response_kind = 'audience_recommendations' AND json_valid(r.response) AND json_type(r.response) = 'ARRAY'
)"""

FLATTEN_RECOMMENDATIONS_SQL = f"WITH {RECS_CTE} SELECT * FROM recs"

RECOMMENDATION_ROLLUP_SQL = f"""
WITH {RECS_CTE},
g AS (SELECT goal, count(*) AS goal_total, count(*) FILTER (WHERE lower(priority) = 'high') AS goal_high_priority
      FROM recs WHERE goal IS NOT NULL GROUP BY goal)
SELECT response_id, recommendation_index, goal, priority, g.goal_total, g.goal_high_priority
FROM recs LEFT JOIN g USING (goal)
"""

SCORES_CTE = f"""
{PIVOT_CTE},
t AS (SELECT trim(customer_id) AS k, count(DISTINCT ticket_id) AS tickets FROM support_tickets
      WHERE customer_id IS NOT NULL GROUP BY 1),
base AS (
  SELECT p.customer_id, COALESCE(t.tickets, 0) AS tickets, COALESCE(p.total_orders, 0) AS orders,
         COALESCE(p.lifetime_value, 0) AS value
  FROM attr_pivot p LEFT JOIN t ON t.k = CAST(p.customer_id AS VARCHAR)
),
scores AS (
  SELECT customer_id, tickets,
    CAST(round(least(1, CAST(tickets AS DECIMAL(38,10)) * 0.1 + CASE WHEN orders = 0 THEN 0.4 ELSE 0 END), 4)
         AS DOUBLE) AS churn_score,
    CAST(round(least(1, greatest(0, CAST(orders AS DECIMAL(38,10)) / 10 + CAST(value AS DECIMAL(38,10)) / 1000000
                                    - CAST(tickets AS DECIMAL(38,10)) / 20)), 4) AS DOUBLE) AS engagement_score,
    CASE WHEN orders >= 8 THEN 'loyal' WHEN orders >= 4 THEN 'active' ELSE 'new_or_lapsing' END AS segment,
    value
  FROM base
)"""

SCORE_CUSTOMERS_SQL = f"""
WITH {SCORES_CTE}
SELECT customer_id, tickets, churn_score,
  CASE WHEN churn_score >= 0.3 THEN 'high' WHEN churn_score >= 0.15 THEN 'medium' ELSE 'low' END AS churn_level,
  engagement_score, segment
FROM scores
"""

RECOMMEND_GOALS_SQL = f"""
WITH {SCORES_CTE}
SELECT customer_id,
  CASE WHEN churn_score >= 0.3 THEN 'reduce_churn' WHEN value >= 200000 THEN 'increase_revenue'
       ELSE 'improve_engagement' END AS goal,
  CASE WHEN churn_score >= 0.3 THEN 'high' WHEN churn_score >= 0.15 THEN 'medium' ELSE 'low' END AS priority
FROM scores
"""

RECENCY_SIGNALS_SQL = f"""
WITH {OLF_CTE}, {RFM_CTE}
SELECT customer_id,
  CASE WHEN days_since_last_order IS NULL THEN NULL WHEN days_since_last_order >= 120 THEN 'high'
       WHEN days_since_last_order >= 60 THEN 'medium' ELSE 'low' END AS churn_risk,
  revenue_last_52_weeks >= 2000 AS high_value, days_since_last_order <= 30 AS active_30d
FROM rfm
"""

UNPIVOT_ATTRIBUTES_SQL = f"""
WITH {PIVOT_CTE}
SELECT customer_id, field_name, field_value FROM (
  SELECT customer_id,
    [('loyalty_tier', loyalty_tier), ('home_city', home_city), ('favorite_category', favorite_category),
     ('preferred_store', preferred_store), ('lifetime_value', CAST(lifetime_value AS VARCHAR)),
     ('ltv', CAST(ltv AS VARCHAR)), ('total_orders', CAST(total_orders AS VARCHAR)),
     ('birthday_month', CAST(birthday_month AS VARCHAR))] AS kv
  FROM attr_pivot), LATERAL (SELECT unnest(kv, recursive := true))
  AS u(field_name, field_value)
"""
