"""Reference SQL (DuckDB dialect) for web analytics, run reports, commerce
reports and publishing queries, written from their definitions and used by
the tests."""

from reachline.plans.gold_sql import CUSTOMER_GOLD_BUILD_SQL, OLF_CTE, RFM_CTE, WIDE_CTE
from reachline.plans.profiles_sql import PROFILES_CTE, SCD2_HISTORY_SQL

LEAD_CONVERSION_SQL = """
WITH e AS (SELECT lower(trim(event_type)) AS k, session_id, event_id, occurred_at FROM web_events),
p AS (SELECT 'today' AS period, TIMESTAMPTZ '2025-06-30 00:00:00+00' AS start
      UNION ALL SELECT '7d', TIMESTAMPTZ '2025-06-24 00:00:00+00'),
c AS (SELECT period,
        (SELECT count(DISTINCT session_id) FROM e WHERE k = 'page_view' AND occurred_at >= p.start
           AND occurred_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00') AS visitors,
        (SELECT count(DISTINCT event_id) FROM e WHERE k = 'lead_submit' AND occurred_at >= p.start
           AND occurred_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00') AS leads
      FROM p)
SELECT period, visitors, leads,
  CASE WHEN visitors = 0 THEN 0.0 ELSE CAST(round(CAST(leads AS DECIMAL(20,6)) * 100 / visitors, 2) AS DOUBLE) END
    AS conversion_percent
FROM c
"""

LEADS_BY_INDUSTRY_SQL = """
WITH l AS (SELECT DISTINCT event_id, lower(source) AS s FROM web_events
           WHERE lower(trim(event_type)) = 'lead_submit' AND occurred_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00'
             AND occurred_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00'),
c AS (SELECT CASE WHEN contains(s, 'health') THEN 'Healthcare' WHEN contains(s, 'finance') THEN 'Finance'
                  WHEN contains(s, 'retail') THEN 'Retail' WHEN contains(s, 'edu') THEN 'Education'
                  ELSE 'Other' END AS industry, event_id FROM l),
i AS (SELECT * FROM (VALUES ('Healthcare'), ('Finance'), ('Retail'), ('Education'), ('Other')) t(industry))
SELECT i.industry, (SELECT count(DISTINCT event_id) FROM c WHERE c.industry = i.industry) AS leads FROM i
"""

URL_ATTRIBUTION_SQL = """
WITH v AS (SELECT DISTINCT event_id, page_url FROM web_events WHERE lower(trim(event_type)) = 'page_view'),
b AS (SELECT page_url, regexp_replace(page_url, '^https?://', '') AS bare FROM v)
SELECT regexp_extract(bare, '^([^/?]*)', 1) AS host,
  CASE WHEN regexp_matches(bare, '^[^/?]*/') THEN regexp_extract(bare, '^[^/?]*/([^?]*)', 1) ELSE '' END AS path,
  CASE WHEN contains(page_url, 'utm_source=') THEN nullif(regexp_extract(page_url, 'utm_source=([^&]*)', 1), '') END
    AS utm_source,
  count(*) AS views
FROM b GROUP BY ALL
"""

DEDUPLICATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM web_events) WHERE rn = 1
"""

EVENT_TIMELINE_SQL = """
WITH e AS (SELECT customer_id, event_id, arg_min(event_type, received_at) AS event_type,
                  arg_min(page_url, received_at) AS page_url, arg_min(occurred_at, received_at) AS occurred_at
           FROM web_events WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY occurred_at DESC, event_id DESC) AS position
      FROM e)
SELECT customer_id, CAST(position AS INTEGER) AS position, event_id, lower(trim(event_type)) AS event_type,
       page_url, occurred_at
FROM r WHERE position <= 100
"""

LEADS_CSV_EXPORT_SQL = """
WITH l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM web_events
  WHERE lower(trim(event_type)) = 'lead_submit') WHERE rn = 1)
SELECT event_id AS id,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.email') END AS email,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.full_name') END
    AS full_name,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.company') END
    AS company,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.use_case') END
    AS use_case,
  source, occurred_at AS created_at
FROM l
"""

SYNC_RUN_STATS_SQL = """
WITH r AS (SELECT * FROM job_runs WHERE job_kind = 'sync' ORDER BY started_at DESC, run_id DESC LIMIT 1000)
SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'running') AS running,
  count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE started_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR) AS runs_24h,
  sum(rows_synced) AS rows_synced, sum(rows_failed) AS rows_failed,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE CAST(round(CAST(count(*) FILTER (WHERE status = 'completed') AS DECIMAL(20,6)) * 100 / count(*), 2)
                 AS DOUBLE) END AS success_percent
FROM r
"""

CAMPAIGN_KPI_REPORT_SQL = """
WITH q AS (SELECT * FROM shop_orders
  WHERE processed_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2025-05-08 00:00:00+00'
    AND cancelled_at IS NULL AND NOT COALESCE(test, false)
    AND financial_status IN ('paid', 'partially_paid', 'partially_refunded', 'authorized')),
f AS (SELECT customer_id, min(processed_at) AS first FROM shop_orders
      WHERE cancelled_at IS NULL AND NOT COALESCE(test, false) GROUP BY customer_id),
t AS (SELECT unnest(transactions) AS tx FROM q)
SELECT
  (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM q)
    AS purchasing_customers,
  (SELECT count(*) FROM q) AS orders,
  (SELECT sum(total_price_usd) FROM q) AS gmv,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE sum(total_price_usd) / count(*) END FROM q) AS aov,
  (SELECT count(*) FROM f WHERE first >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
     AND first < TIMESTAMPTZ '2025-05-08 00:00:00+00') AS new_customers,
  (SELECT count(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM q)) AS lines,
  (SELECT CAST(COALESCE(sum(quantity), 0) AS BIGINT) FROM order_lines WHERE order_id IN (SELECT order_id FROM q))
    AS units,
  (SELECT count(*) FROM t WHERE tx.kind IN ('sale', 'capture') AND tx.status = 'success'
     AND NOT COALESCE(tx.test, false)) AS transactions
"""

DERIVED_MEASURES_SQL = """
SELECT digital_vs_retail, CAST(sum(gross_sales_usd) AS DECIMAL(18,2)) AS gross,
  CAST(sum(gross_sales_usd - COALESCE(total_discounts_usd, 0) - COALESCE(duties_usd, 0)) AS DECIMAL(18,2)) AS net,
  CASE WHEN sum(gross_sales_usd) = 0 THEN NULL
       ELSE CAST(sum(COALESCE(total_discounts_usd, 0)) AS DOUBLE) / CAST(sum(gross_sales_usd) AS DOUBLE) END
    AS discount_rate
FROM order_lines GROUP BY digital_vs_retail
"""

ORDER_TIMELINE_SQL = f"""
WITH {OLF_CTE},
o AS (SELECT customer_id, order_id, max(order_processed_date) AS order_date,
             CAST(sum(line_revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(COALESCE(qty, 0)) AS BIGINT) AS units,
             max(channel) AS channel
      FROM olf WHERE customer_id IS NOT NULL AND order_processed_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS position FROM o)
SELECT customer_id, CAST(position AS INTEGER) AS position, order_id, 'order_placed' AS event_type, order_date,
       revenue, units, channel
FROM r WHERE position <= 100
"""

PROJECT_COLUMNS_SQL = """
SELECT record_id AS src_record_id, nullif(customer_id, '') AS src_customer_id, nullif(first_name, '') AS src_first_name,
  nullif(last_name, '') AS src_last_name, nullif(gender, '') AS src_gender, nullif(dob, '') AS src_dob,
  nullif(signup_date, '') AS src_signup_date, nullif(city, '') AS src_city, nullif(state, '') AS src_state,
  nullif(country, '') AS src_country, latitude AS src_latitude, longitude AS src_longitude,
  nullif(is_subscribed, '') AS src_is_subscribed, nullif(lifetime_value, '') AS src_lifetime_value,
  nullif(source, '') AS src_source, updated_at AS src_updated_at
FROM customer_records
"""

UNION_TABLES_SQL = """
SELECT 'customer_attributes' AS source_table, customer_id, attribute_name, attribute_value, NULL::VARCHAR AS channel,
       NULL::VARCHAR AS status, updated_at, NULL::TIMESTAMPTZ AS changed_at FROM customer_attributes
UNION ALL
SELECT 'consent_changes', customer_id, NULL, NULL, channel, status, NULL, changed_at FROM consent_changes
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT change_id, md5(COALESCE(CAST(customer_id AS VARCHAR), '') || '-' || COALESCE(channel, '') || '-'
                      || COALESCE(device_id, '')) AS surrogate_key
FROM consent_changes
"""

PUBLISHED_AUDIENCE_READ_SQL = """
WITH p AS (SELECT segment_id, max(computed_at) AS run_at FROM segment_members
           WHERE segment_id IN (1, 2, 3) AND computed_at <= TIMESTAMPTZ '2025-06-25 00:00:00+00' GROUP BY 1)
SELECT DISTINCT m.segment_id, m.customer_id, p.run_at
FROM segment_members m JOIN p ON p.segment_id = m.segment_id AND p.run_at = m.computed_at
"""

AUDIENCE_PUBLISH_SQL = f"""
WITH {WIDE_CTE},
mem AS (SELECT DISTINCT customer_id FROM segment_members
        WHERE segment_id = 3 AND computed_at = (SELECT max(computed_at) FROM segment_members WHERE segment_id = 3))
SELECT CAST(3 AS BIGINT) AS seg_id, 'r-20250701' AS run_id, m.customer_id AS cust_id,
  CAST(m.customer_id AS VARCHAR) AS external_id, w.email,
  json_object('customer_id', m.customer_id, 'email', w.email, 'loyalty_tier', w.loyalty_tier,
              'revenue_last_52_weeks', CAST(w.revenue_last_52_weeks AS DOUBLE))::VARCHAR AS payload,
  TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM mem m LEFT JOIN wide w USING (customer_id)
"""

AUDIENCE_CSV_EXPORT_SQL = f"""
WITH {PROFILES_CTE}
SELECT external_id, email, phone, first_name, last_name FROM profiles
WHERE external_id IN (SELECT CAST(customer_id AS VARCHAR) FROM segment_members WHERE segment_id = 1)
"""

CHECK_ROW_COUNTS_SQL = f"""
WITH {OLF_CTE},
a AS (SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows_a FROM shop_orders
      WHERE cancelled_at IS NULL GROUP BY 1),
b AS (SELECT order_processed_date AS day, count(*) AS rows_b
      FROM (SELECT DISTINCT order_id, order_processed_date FROM olf) GROUP BY 1)
SELECT COALESCE(a.day, b.day) AS day, COALESCE(rows_a, 0) AS rows_a, COALESCE(rows_b, 0) AS rows_b
FROM a FULL JOIN b ON a.day IS NOT DISTINCT FROM b.day
WHERE COALESCE(rows_a, 0) <> COALESCE(rows_b, 0)
"""

CHECK_TABLE_EQUALITY_SQL = f"""
WITH {OLF_CTE},
a AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
b AS (SELECT DISTINCT order_id, customer_id FROM olf)
SELECT 'a_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_only', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

CHECK_EXCLUSIVE_RANGES_SQL = f"""
WITH h AS ({SCD2_HISTORY_SQL}),
n AS (SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, effective_to) AS nxt
      FROM h),
r AS (SELECT customer_id, effective_from, effective_to,
        CASE WHEN effective_from IS NULL OR effective_to IS NULL THEN 'null'
             WHEN effective_from > effective_to THEN 'inverted'
             WHEN effective_from = effective_to THEN 'zero_length'
             WHEN nxt IS NOT NULL AND effective_to > nxt THEN 'overlap' END AS reason FROM n)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FRESHNESS_BODY = """
f AS (
  SELECT 'customer_records' AS table_name, 'updated_at' AS "column", (SELECT max(updated_at) FROM customer_records) AS newest,
         (SELECT count(*) FROM customer_records) AS rows
  UNION ALL SELECT 'shop_orders', 'updated_at', (SELECT max(updated_at) FROM shop_orders), (SELECT count(*) FROM shop_orders)
  UNION ALL SELECT 'web_events', 'received_at', (SELECT max(received_at) FROM web_events), (SELECT count(*) FROM web_events)
  UNION ALL SELECT 'consent_changes', 'changed_at', (SELECT max(changed_at) FROM consent_changes),
                   (SELECT count(*) FROM consent_changes)
  UNION ALL SELECT 'job_runs', 'started_at', (SELECT max(started_at) FROM job_runs), (SELECT count(*) FROM job_runs)
  UNION ALL SELECT 'stores', NULL, NULL, (SELECT count(*) FROM stores)
)"""

TABLE_FRESHNESS_SQL = f"""
WITH {FRESHNESS_BODY}
SELECT table_name, "column", newest,
  CASE WHEN newest IS NULL THEN 'unknown' WHEN newest >= TIMESTAMPTZ '2025-06-30 07:00:00+00' THEN 'ok' ELSE 'stale' END
    AS status
FROM f
"""

MODEL_HEALTH_REPORT_SQL = f"""
WITH {FRESHNESS_BODY}
SELECT table_name, "column", newest,
  CASE WHEN newest IS NULL THEN 'unknown' WHEN newest >= TIMESTAMPTZ '2025-06-30 07:00:00+00' THEN 'ok' ELSE 'stale' END
    AS status, rows
FROM f
"""

WAREHOUSE_LOAD_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS rows_loaded FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'consent_changes', count(*) FROM consent_changes
"""

WAREHOUSE_SNAPSHOT_SQL = """
SELECT 'customer_records' AS table_name, count(*) AS rows_copied, 'ok' AS status FROM customer_records
UNION ALL SELECT 'shop_orders', count(*), 'ok' FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), 'ok' FROM order_lines
UNION ALL SELECT 'consent_changes', count(*), 'ok' FROM consent_changes
"""

DISCOVER_RELATIONSHIPS_SQL = """
WITH k AS (SELECT DISTINCT store_id FROM shop_orders WHERE store_id IS NOT NULL)
SELECT 'shop_orders' AS table_name, 'store_id' AS "column", 'stores' AS candidate,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE store_id IN (SELECT store_id FROM stores)) / count(*) END AS matched_share
FROM k
"""

RULE_NUMERIC_SQL = f"""
WITH {OLF_CTE}, {RFM_CTE}
SELECT customer_id, revenue_last_52_weeks FROM rfm WHERE revenue_last_52_weeks BETWEEN 200 AND 1000
"""

RULE_DATE_SQL = f"""
WITH {OLF_CTE}, {RFM_CTE}
SELECT customer_id, last_order_date FROM rfm WHERE last_order_date >= DATE '2025-04-02'
"""

CUSTOMER_STAR_VIEW_SQL = f"""
WITH {WIDE_CTE}, cur AS (SELECT * FROM ({SCD2_HISTORY_SQL}) WHERE is_current)
SELECT k.customer_id, c.city, c.country, p.preferred_channel, r.revenue_last_52_weeks
FROM keys k LEFT JOIN cur c ON c.customer_id = CAST(k.customer_id AS VARCHAR)
LEFT JOIN prefs p ON p.customer_id = k.customer_id LEFT JOIN rfm r ON r.customer_id = k.customer_id
"""

CUSTOMER_STATS_SQL = f"""
WITH {PROFILES_CTE},
ids AS (SELECT DISTINCT external_id, COALESCE(nullif(lower(trim(source)), ''), 'unknown') AS source FROM acc),
src AS (SELECT source, count(*) AS n FROM ids GROUP BY 1)
SELECT (SELECT count(*) FROM profiles) AS total_profiles,
  (SELECT count(*) FROM profiles WHERE first_record_at >= TIMESTAMPTZ '2025-06-20 00:00:00+00'
     AND first_record_at <= TIMESTAMPTZ '2025-06-20 12:00:00+00') AS added_today,
  (SELECT count(*) FROM profiles WHERE first_record_at >= TIMESTAMPTZ '2025-06-13 00:00:00+00'
     AND first_record_at <= TIMESTAMPTZ '2025-06-20 12:00:00+00') AS added_this_week,
  (SELECT CASE WHEN count(DISTINCT customer_id) = 0 THEN 0.0
               ELSE CAST(round(CAST(count(*) AS DECIMAL(20,6)) / count(DISTINCT customer_id), 1) AS DOUBLE) END
   FROM customer_attributes) AS attributes_per_customer,
  (SELECT list(source ORDER BY n DESC, source) FROM (SELECT * FROM src ORDER BY n DESC, source LIMIT 5))
    AS top_sources
"""

SCHEMA_DRIFT_IMPACT_SQL = """
SELECT * FROM (VALUES
  ('zip', 'removed', 'string', NULL, NULL),
  ('gender', 'added', NULL, 'string', NULL), ('dob', 'added', NULL, 'string', NULL),
  ('signup_date', 'added', NULL, 'string', NULL), ('address', 'added', NULL, 'string', NULL),
  ('city', 'added', NULL, 'string', NULL), ('state', 'added', NULL, 'string', NULL),
  ('country', 'added', NULL, 'string', NULL), ('latitude', 'added', NULL, 'double', NULL),
  ('longitude', 'added', NULL, 'double', NULL), ('source', 'added', NULL, 'string', NULL)
) t("column", change, old_type, new_type, rows_not_fitting)
UNION ALL
SELECT 'lifetime_value', 'type_changed', 'double', 'string',
  count(*) FILTER (WHERE lifetime_value IS NOT NULL AND NOT (
    regexp_matches(trim(lifetime_value), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')
    OR lower(trim(lifetime_value)) = 'nan'))
FROM customer_records
UNION ALL
SELECT 'is_subscribed', 'type_changed', 'boolean', 'string',
  count(*) FILTER (WHERE is_subscribed IS NOT NULL AND lower(trim(is_subscribed)) NOT IN ('true', 'false'))
FROM customer_records
"""


def _declared_check_counts() -> str:
    from reachline.plans import quality_sql as Q
    checks = {
        "check_not_null": Q.CHECK_NOT_NULL_SQL, "check_unique": Q.CHECK_UNIQUE_SQL,
        "check_relationships": Q.CHECK_RELATIONSHIPS_SQL, "check_values": Q.CHECK_VALUES_SQL,
        "check_range": Q.CHECK_RANGE_SQL, "check_expression": Q.CHECK_EXPRESSION_SQL,
        "check_not_blank": Q.CHECK_NOT_BLANK_SQL, "check_completeness": Q.CHECK_COMPLETENESS_SQL,
        "check_not_constant": Q.CHECK_NOT_CONSTANT_SQL, "check_row_counts": CHECK_ROW_COUNTS_SQL,
        "check_cardinality": Q.CHECK_CARDINALITY_SQL, "check_table_equality": CHECK_TABLE_EQUALITY_SQL,
        "check_sequence": Q.CHECK_SEQUENCE_SQL, "check_exclusive_ranges": CHECK_EXCLUSIVE_RANGES_SQL,
        "check_recency": Q.CHECK_RECENCY_SQL,
    }
    parts = [f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS failures" for name, sql in checks.items()]
    return "\nUNION ALL\n".join(parts)


# Failures per declared data test, and pass or fail.
DATA_QUALITY_CHECKS_SQL = f"""
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({_declared_check_counts()})
"""

LEAD_SEARCH_SQL = """
WITH l AS (SELECT * FROM web_events WHERE lower(trim(event_type)) = 'lead_submit'
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
f AS (SELECT event_id AS id,
        CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.email') END AS email,
        CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.full_name') END
          AS full_name,
        CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.company') END
          AS company,
        source, occurred_at AS created_at FROM l),
m AS (SELECT * FROM f WHERE COALESCE(contains(lower(id), 'health'), false)
        OR COALESCE(contains(lower(email), 'health'), false) OR COALESCE(contains(lower(full_name), 'health'), false)
        OR COALESCE(contains(lower(company), 'health'), false) OR COALESCE(contains(lower(source), 'health'), false)),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position,
             count(*) OVER () AS total FROM m)
SELECT id, email, full_name, company, source, created_at, position, total FROM r WHERE position <= 50
"""

CAMPAIGN_SEND_LIST_SQL = f"""
WITH wide AS ({CUSTOMER_GOLD_BUILD_SQL}),
m AS (SELECT DISTINCT s.segment_id, s.customer_id FROM segment_members s
      JOIN (SELECT segment_id, max(computed_at) AS computed_at FROM segment_members GROUP BY 1) USING (segment_id, computed_at)),
mailed AS (SELECT user_id FROM message_deliveries
           WHERE coalesce(nullif(lower(trim(details.type)), ''), nullif(lower(trim(channel)), '')) = 'email'
             AND sent_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 7 DAY AND sent_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
             AND user_id IS NOT NULL),
good AS (SELECT w.customer_id, w.email FROM wide w
         WHERE w.email IS NOT NULL AND w.email_subscribed AND NOT w.email_hard_bounce
           AND w.customer_id IN (SELECT customer_id FROM m WHERE segment_id IN (1, 30))
           AND w.customer_id NOT IN (SELECT customer_id FROM m WHERE segment_id = 3 AND customer_id IS NOT NULL)
           AND w.customer_id NOT IN (SELECT user_id FROM mailed))
SELECT customer_id, email, (SELECT list_sort(list(CAST(segment_id AS INTEGER))) FROM m
                            WHERE m.customer_id = good.customer_id AND segment_id IN (1, 30)) AS audiences
FROM good WHERE customer_id IN (SELECT min(customer_id) FROM good GROUP BY email)
"""
