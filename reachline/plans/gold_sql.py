"""Reference SQL (DuckDB dialect) for the gold-layer queries.

Written straight from each query's definition, independently of the
DataFrame code, and used by the tests to check it. Tables are views named
after the raw tables."""

# order_line_fact: one row per line of an uncancelled order.
OLF_CTE = """
olf AS (
  SELECT l.line_id, l.order_id, o.customer_id,
         (o.processed_at AT TIME ZONE 'UTC')::DATE AS order_processed_date,
         (o.processed_at AT TIME ZONE 'America/Los_Angeles')::DATE AS order_processed_date_pst,
         l.product_id || ':' || l.variant_id AS product_variant_key,
         l.quantity AS qty,
         CAST(l.gross_sales_usd - COALESCE(l.total_discounts_usd, 0) - COALESCE(l.duties_usd, 0) AS DECIMAL(18,2)) AS line_revenue,
         CAST(COALESCE(l.total_discounts_usd, 0) AS DECIMAL(18,2)) AS discount_amount,
         lower(trim(l.digital_vs_retail)) AS channel,
         o.processed_at, o.destination_country_code, o.store_id
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.cancelled_at IS NULL
)"""

ORDER_LINE_FACT_SQL = f"""
WITH {OLF_CTE}
SELECT line_id, order_id, customer_id, order_processed_date, order_processed_date_pst,
       product_variant_key, qty, line_revenue, discount_amount, channel
FROM olf
"""

RFM_CTE = """
rfm_lines AS (
  SELECT * FROM olf
  WHERE customer_id IS NOT NULL AND processed_at IS NOT NULL AND channel IN ('digital', 'retail')
),
rfm AS (
  SELECT customer_id,
    min(order_processed_date) AS first_order_date,
    max(order_processed_date) AS last_order_date,
    CAST(DATE '2025-07-01' - min(order_processed_date) AS INTEGER) AS days_since_first_order,
    CAST(DATE '2025-07-01' - max(order_processed_date) AS INTEGER) AS days_since_last_order,
    count(DISTINCT order_id) FILTER (WHERE processed_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 364 DAY
                                       AND processed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00') AS orders_last_52_weeks,
    CAST(COALESCE(sum(line_revenue) FILTER (WHERE processed_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 364 DAY
                                       AND processed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'), 0) AS DECIMAL(18,2)) AS revenue_last_52_weeks,
    count(DISTINCT order_id) FILTER (WHERE processed_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1095 DAY
                                       AND processed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00') AS total_orders_l3y,
    CAST(COALESCE(sum(line_revenue) FILTER (WHERE processed_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1095 DAY
                                       AND processed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'), 0) AS DECIMAL(18,2)) AS total_revenue_l3y,
    CAST(COALESCE(sum(COALESCE(qty, 0)) FILTER (WHERE processed_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1095 DAY
                                       AND processed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'), 0) AS BIGINT) AS total_units_l3y
  FROM rfm_lines GROUP BY customer_id
)"""

RFM_FACT_SQL = f"""
WITH {OLF_CTE}, {RFM_CTE}
SELECT *, CASE WHEN total_units_l3y = 0 THEN 0.0
               ELSE CAST(total_revenue_l3y AS DOUBLE) / total_units_l3y END AS revenue_per_unit_l3y
FROM rfm
"""

PREFS_CTE = """
cc AS (
  SELECT customer_id, lower(trim(channel)) AS ch, lower(trim(status)) AS st, device_id, changed_at, change_id
  FROM consent_changes
),
email_latest AS (
  SELECT customer_id, arg_max(st, (changed_at, change_id)) AS email_status, max(changed_at) AS email_last_changed_at,
         bool_or(st = 'hardbounce') AND NOT bool_or(st = 'softbounce') AS email_hard_bounce
  FROM cc WHERE ch = 'email' GROUP BY customer_id
),
sms_latest AS (
  SELECT customer_id, arg_max(st, (changed_at, change_id)) AS sms_status, max(changed_at) AS sms_last_changed_at
  FROM cc WHERE ch = 'sms' GROUP BY customer_id
),
push_dev AS (
  SELECT customer_id, device_id, arg_max(st, (changed_at, change_id)) AS st
  FROM cc WHERE ch = 'push' GROUP BY customer_id, device_id
),
push AS (
  SELECT customer_id, CAST(count(device_id) AS INTEGER) AS push_devices_count,
         bool_or(st = 'opt_in' AND device_id IS NOT NULL) AS push_enabled
  FROM push_dev GROUP BY customer_id
),
prefs0 AS (
  SELECT k.customer_id, e.email_status,
         COALESCE(e.email_status = 'opted_in', false) AS email_subscribed,
         COALESCE(e.email_hard_bounce, false) AS email_hard_bounce,
         s.sms_status, COALESCE(s.sms_status = 'subscribed', false) AS sms_subscribed,
         COALESCE(p.push_devices_count, 0) AS push_devices_count,
         COALESCE(p.push_enabled, false) AS push_enabled,
         e.email_last_changed_at, s.sms_last_changed_at
  FROM (SELECT DISTINCT customer_id FROM consent_changes) k
  LEFT JOIN email_latest e USING (customer_id)
  LEFT JOIN sms_latest s USING (customer_id)
  LEFT JOIN push p USING (customer_id)
),
prefs AS (
  SELECT customer_id, email_status, email_subscribed, email_hard_bounce, sms_status, sms_subscribed,
         push_devices_count, push_enabled,
         CASE WHEN email_subscribed AND NOT email_hard_bounce THEN 'email' WHEN sms_subscribed THEN 'sms'
              WHEN push_enabled THEN 'push' ELSE 'none' END AS preferred_channel,
         CAST(email_subscribed AS INTEGER) + CAST(sms_subscribed AS INTEGER) + CAST(push_enabled AS INTEGER)
           AS total_channels_subscribed,
         email_last_changed_at, sms_last_changed_at
  FROM prefs0
)"""

CONTACT_PREFERENCES_SQL = f"WITH {PREFS_CTE} SELECT * FROM prefs"

GEO_CTE = """
geo_lines AS (
  SELECT f.customer_id, f.channel,
         CASE WHEN f.channel = 'digital' THEN nullif(upper(trim(f.destination_country_code)), '')
              WHEN f.channel = 'retail' THEN nullif(upper(trim(s.country_code)), '') END AS cc
  FROM olf f LEFT JOIN stores s ON s.store_id = f.store_id
  WHERE f.customer_id IS NOT NULL
),
geo AS (
  SELECT customer_id,
    CASE WHEN bool_or(channel = 'digital' AND cc = 'US') AND bool_or(channel = 'digital' AND cc <> 'US') THEN 'Both'
         WHEN bool_or(channel = 'digital' AND cc = 'US') THEN 'Domestic'
         WHEN bool_or(channel = 'digital' AND cc <> 'US') THEN 'International' ELSE 'Unknown' END AS digital_geo_segment,
    CASE WHEN bool_or(cc = 'US') AND bool_or(cc <> 'US') THEN 'Both'
         WHEN bool_or(cc = 'US') THEN 'Domestic'
         WHEN bool_or(cc <> 'US') THEN 'International' ELSE 'Unknown' END AS omni_geo_segment
  FROM geo_lines GROUP BY customer_id
)"""

GEO_SEGMENT_SQL = f"WITH {OLF_CTE}, {GEO_CTE} SELECT * FROM geo"

WIDE_CTE = f"""
{OLF_CTE}, {RFM_CTE}, {PREFS_CTE}, {GEO_CTE},
keys AS (
  SELECT DISTINCT CAST(trim(customer_id) AS BIGINT) AS customer_id FROM customer_records
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND TRY_CAST(trim(customer_id) AS BIGINT) > 0
),
emails AS (
  SELECT CAST(trim(customer_id) AS BIGINT) AS customer_id, arg_max(lower(trim(email)), (updated_at, record_id)) AS email
  FROM customer_records
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND TRY_CAST(trim(customer_id) AS BIGINT) > 0
    AND email IS NOT NULL AND trim(email) <> ''
  GROUP BY 1
),
loyalty AS (
  SELECT customer_id, nullif(lower(trim(attribute_value)), '') AS loyalty_tier FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, id DESC) AS rn
    FROM customer_attributes WHERE lower(trim(attribute_name)) = 'loyalty_tier') WHERE rn = 1
),
wide AS (
  SELECT k.customer_id, e.email, l.loyalty_tier,
    COALESCE(p.email_subscribed, false) AS email_subscribed,
    COALESCE(p.email_hard_bounce, false) AS email_hard_bounce,
    COALESCE(p.sms_subscribed, false) AS sms_subscribed,
    COALESCE(p.push_enabled, false) AS push_enabled,
    COALESCE(p.preferred_channel, 'none') AS preferred_channel,
    COALESCE(g.digital_geo_segment, 'Unknown') AS digital_geo_segment,
    COALESCE(g.omni_geo_segment, 'Unknown') AS omni_geo_segment,
    r.first_order_date, r.last_order_date,
    COALESCE(r.orders_last_52_weeks, 0) AS orders_last_52_weeks,
    COALESCE(r.revenue_last_52_weeks, 0) AS revenue_last_52_weeks,
    COALESCE(r.total_orders_l3y, 0) AS total_orders_l3y,
    COALESCE(r.total_revenue_l3y, 0) AS total_revenue_l3y
  FROM keys k LEFT JOIN emails e USING (customer_id) LEFT JOIN loyalty l USING (customer_id)
  LEFT JOIN prefs p USING (customer_id) LEFT JOIN geo g USING (customer_id) LEFT JOIN rfm r USING (customer_id)
)"""

CUSTOMER_GOLD_BUILD_SQL = f"WITH {WIDE_CTE} SELECT * FROM wide"

AUDIENCE_TOP_N_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id, email, revenue_last_52_weeks,
       CAST(row_number() OVER (ORDER BY revenue_last_52_weeks DESC, customer_id) AS INTEGER) AS position
FROM wide WHERE email_subscribed AND revenue_last_52_weeks >= 1000
ORDER BY revenue_last_52_weeks DESC, customer_id LIMIT 5000
"""

AUDIENCE_PREVIEW_SQL = f"""
WITH {WIDE_CTE},
m AS (SELECT customer_id FROM wide WHERE email_subscribed AND omni_geo_segment = 'Domestic')
SELECT customer_id, (SELECT count(*) FROM m) AS audience_size FROM m ORDER BY customer_id LIMIT 5
"""

AUDIENCE_EXTRACT_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id, email, loyalty_tier, revenue_last_52_weeks FROM wide
WHERE email_subscribed AND revenue_last_52_weeks >= 1000
"""

AUDIENCE_FUNNEL_SQL = f"""
WITH {WIDE_CTE}
SELECT 1 AS step, count(*) AS audience_size FROM wide WHERE email_subscribed
UNION ALL SELECT 2, count(*) FROM wide WHERE email_subscribed AND revenue_last_52_weeks >= 100
UNION ALL SELECT 3, count(*) FROM wide WHERE email_subscribed AND revenue_last_52_weeks >= 100
                                       AND omni_geo_segment = 'Domestic'
UNION ALL SELECT 4, count(*) FROM wide WHERE email_subscribed AND revenue_last_52_weeks >= 100
                                       AND omni_geo_segment = 'Domestic' AND loyalty_tier IS NOT NULL
"""

AUDIENCE_WATERFALL_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id,
  CASE WHEN revenue_last_52_weeks >= 2000 THEN 'vip'
       WHEN last_order_date < DATE '2025-01-01' THEN 'lapsed'
       WHEN email_subscribed THEN 'email' ELSE 'other' END AS stage
FROM wide
"""

AUDIENCE_MIXED_LOGIC_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id FROM wide WHERE (sms_subscribed OR email_subscribed) AND revenue_last_52_weeks >= 300
"""

VIEW_FILTER_VALUES_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id, loyalty_tier FROM wide WHERE loyalty_tier IS NULL OR loyalty_tier NOT IN ('bronze', 'silver')
"""

VIEW_FILTER_TEXT_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id, email FROM wide
WHERE suffix(lower(email), '@example.com') OR suffix(lower(email), '@mail.test')
"""

VIEW_FILTER_TIME_SQL = f"""
WITH {WIDE_CTE}
SELECT customer_id, last_order_date FROM wide
WHERE last_order_date >= DATE '2024-01-01' AND last_order_date <= DATE '2024-06-30'
"""

MARKETING_ROLLUP_SQL = f"""
WITH {WIDE_CTE}
SELECT loyalty_tier, preferred_channel, omni_geo_segment, email_subscribed, sms_subscribed, push_enabled,
       count(*) AS customers,
       count(*) FILTER (WHERE email_subscribed AND NOT email_hard_bounce) AS email_reachable,
       CAST(sum(orders_last_52_weeks) AS BIGINT) AS orders_last_52_weeks,
       CAST(sum(revenue_last_52_weeks) AS DECIMAL(18,2)) AS revenue_last_52_weeks,
       CAST(sum(total_orders_l3y) AS BIGINT) AS total_orders_l3y,
       CAST(sum(total_revenue_l3y) AS DECIMAL(18,2)) AS total_revenue_l3y
FROM wide GROUP BY ALL
"""

CHANNEL_REACHABILITY_SQL = f"""
WITH {WIDE_CTE}
SELECT omni_geo_segment, count(*) AS customers,
       count(*) FILTER (WHERE email_subscribed AND NOT email_hard_bounce) AS email_reachable,
       count(*) FILTER (WHERE sms_subscribed) AS sms_reachable,
       count(*) FILTER (WHERE push_enabled) AS push_reachable,
       count(loyalty_tier) AS loyalty_members
FROM wide GROUP BY omni_geo_segment
"""

REVENUE_BREAKDOWN_SQL = f"""
WITH {WIDE_CTE}
SELECT omni_geo_segment, count(*) AS customers,
       count(*) FILTER (WHERE orders_last_52_weeks = 0) AS dormant,
       CAST(sum(total_revenue_l3y) AS DECIMAL(18,2)) AS revenue_l3y,
       CAST(sum(total_orders_l3y) AS BIGINT) AS orders_l3y,
       CASE WHEN sum(total_orders_l3y) = 0 THEN NULL
            ELSE CAST(sum(total_revenue_l3y) AS DOUBLE) / sum(total_orders_l3y) END AS aov
FROM wide GROUP BY omni_geo_segment
"""

METRIC_QUERY_SQL = f"""
WITH {OLF_CTE}
SELECT channel, date_trunc('month', order_processed_date)::DATE AS month, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, CAST(sum(line_revenue) AS DECIMAL(18,2)) AS revenue,
       avg(CAST(line_revenue AS DOUBLE)) AS avg_line_revenue
FROM olf WHERE order_processed_date IS NOT NULL AND (channel IS NULL OR channel <> 'other')
GROUP BY ALL HAVING sum(line_revenue) > 1000
"""

CUSTOMER_ORDER_METRICS_SQL = f"""
WITH {OLF_CTE},
k AS (SELECT * FROM olf WHERE customer_id IS NOT NULL),
tot AS (SELECT customer_id, sum(line_revenue) AS t FROM k GROUP BY customer_id),
cg AS (SELECT DISTINCT channel, customer_id FROM k)
SELECT k.channel, count(DISTINCT k.customer_id) AS customers, count(DISTINCT k.order_id) AS orders,
       CAST(sum(k.line_revenue) AS DECIMAL(18,2)) AS line_revenue,
       CAST(sum(COALESCE(k.qty, 0)) AS BIGINT) AS units,
       (SELECT avg(CAST(tot.t AS DOUBLE)) FROM cg JOIN tot USING (customer_id)
         WHERE cg.channel IS NOT DISTINCT FROM k.channel) AS avg_customer_revenue
FROM k GROUP BY k.channel
"""

MONTHLY_TRENDS_SQL = f"""
WITH {OLF_CTE},
months AS (SELECT (DATE '2024-07-01' + to_months(i))::DATE AS month FROM range(12) t(i)),
d AS (SELECT * FROM olf WHERE order_processed_date IS NOT NULL),
firsts AS (SELECT customer_id, min(order_processed_date) AS f FROM d WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT m.month,
  CAST(COALESCE((SELECT sum(line_revenue) FROM d WHERE date_trunc('month', d.order_processed_date) = m.month), 0)
       AS DECIMAL(18,2)) AS revenue,
  (SELECT count(*) FROM firsts WHERE date_trunc('month', f) = m.month) AS new_customers
FROM months m
"""

ORDER_CADENCE_SQL = f"""
WITH {OLF_CTE},
o AS (SELECT DISTINCT customer_id, order_id, processed_at, order_processed_date FROM olf
      WHERE customer_id IS NOT NULL AND channel IN ('digital', 'retail')
        AND processed_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1095 DAY
        AND processed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
g AS (SELECT customer_id, order_processed_date - lag(order_processed_date) OVER
        (PARTITION BY customer_id ORDER BY processed_at, order_id) AS gap FROM o)
SELECT customer_id, count(*) AS order_count, avg(gap) AS avg_days_between_orders FROM g GROUP BY customer_id
"""

PROMO_PARTICIPATION_SQL = f"""
WITH {OLF_CTE}
SELECT customer_id,
  CAST(max(CASE WHEN order_processed_date_pst BETWEEN DATE '2023-05-01' AND DATE '2023-05-07' THEN 1 ELSE 0 END) AS INTEGER) AS anniversary_2023,
  CAST(max(CASE WHEN order_processed_date_pst BETWEEN DATE '2024-05-01' AND DATE '2024-05-07' THEN 1 ELSE 0 END) AS INTEGER) AS anniversary_2024,
  CAST(max(CASE WHEN order_processed_date_pst BETWEEN DATE '2025-05-01' AND DATE '2025-05-07' THEN 1 ELSE 0 END) AS INTEGER) AS anniversary_2025,
  CAST(max(CASE WHEN order_processed_date_pst BETWEEN DATE '2022-11-25' AND DATE '2022-12-31' THEN 1 ELSE 0 END) AS INTEGER) AS holiday_2022,
  CAST(max(CASE WHEN order_processed_date_pst BETWEEN DATE '2023-11-24' AND DATE '2023-12-31' THEN 1 ELSE 0 END) AS INTEGER) AS holiday_2023,
  CAST(max(CASE WHEN order_processed_date_pst BETWEEN DATE '2024-11-29' AND DATE '2024-12-31' THEN 1 ELSE 0 END) AS INTEGER) AS holiday_2024
FROM olf WHERE customer_id IS NOT NULL AND channel IN ('digital', 'retail') GROUP BY customer_id
"""
