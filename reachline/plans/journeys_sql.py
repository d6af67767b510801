"""Reference SQL for journey reports, replayed deliveries and overlaps of several audiences."""

JOURNEY_PERFORMANCE_SQL = """
WITH m AS (SELECT DISTINCT ON (message_id) message_id, journey_id, template_id, user_id, sent_at, lower(status) AS status
           FROM message_deliveries WHERE journey_id IS NOT NULL),
o AS (SELECT order_id, customer_id, processed_at, COALESCE(total_price_usd, 0) AS revenue FROM shop_orders
      WHERE processed_at IS NOT NULL AND cancelled_at IS NULL AND NOT COALESCE(test, false)
        AND financial_status IN ('paid', 'partially_paid', 'partially_refunded', 'authorized')),
c AS (SELECT o.order_id, any_value(o.revenue) AS revenue, arg_max(m.message_id, (m.sent_at, m.message_id)) AS message_id
      FROM o JOIN m ON m.user_id = o.customer_id AND m.status IN ('delivered', 'opened', 'clicked')
       AND m.sent_at BETWEEN o.processed_at - INTERVAL 14 DAY AND o.processed_at GROUP BY o.order_id),
r AS (SELECT journey_id, template_id, count(*) AS orders, sum(revenue) AS revenue FROM c JOIN m USING (message_id)
      GROUP BY ALL),
g AS (SELECT journey_id, template_id, count(*) AS messages, count(DISTINCT user_id) AS users,
        count(*) FILTER (status IN ('delivered', 'opened', 'clicked')) AS delivered,
        count(*) FILTER (status IN ('opened', 'clicked')) AS opened, count(*) FILTER (status = 'clicked') AS clicked,
        count(*) FILTER (status IN ('bounced', 'failed')) AS failed FROM m GROUP BY ALL)
SELECT g.*, opened / nullif(delivered, 0) AS open_rate, clicked / nullif(delivered, 0) AS click_rate,
       COALESCE(r.orders, 0) AS orders, CAST(COALESCE(r.revenue, 0) AS DOUBLE) AS revenue
FROM g LEFT JOIN r ON g.journey_id = r.journey_id AND g.template_id IS NOT DISTINCT FROM r.template_id
"""

FAILED_DELIVERY_REPLAY_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) record_id, updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS early,
             CASE WHEN trim(customer_id) NOT IN ('', '0') THEN trim(customer_id) END AS external_id,
             nullif(lower(trim(email)), '') AS email
           FROM customer_records WHERE updated_at > TIMESTAMPTZ '2024-01-01 00:00:00+00'),
o AS (SELECT *, CASE WHEN external_id IS NULL AND email IS NULL THEN 'skipped'
                     WHEN early AND email LIKE '%@example.com' THEN 'failed' ELSE 'synced' END AS first_outcome FROM r)
SELECT record_id, external_id, email, first_outcome,
       CASE WHEN first_outcome = 'skipped' THEN NULL WHEN early AND first_outcome = 'synced' THEN 1 ELSE 2 END AS delivered_run,
       CASE first_outcome WHEN 'skipped' THEN 0 WHEN 'failed' THEN 2 ELSE 1 END AS attempts
FROM o
"""

AUDIENCE_MULTI_OVERLAP_SQL = """
WITH buyers AS (SELECT customer_id FROM customer_attributes WHERE lower(trim(attribute_name)) = 'total_orders'
                  AND regexp_full_match(trim(attribute_value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                GROUP BY customer_id HAVING max(CAST(trim(attribute_value) AS DOUBLE)) >= 3),
m AS (SELECT DISTINCT segment_id, customer_id FROM segment_members SEMI JOIN buyers USING (customer_id)
      WHERE segment_id IN (1, 2, 3, 4) AND segment_id IN (SELECT segment_id FROM audience_defs)),
c AS (SELECT mask, list_filter([1, 2, 3, 4], lambda s: (mask >> (s - 1)) & 1 = 1) AS ids FROM range(1, 16) t(mask)),
held AS (SELECT customer_id, sum(1 << (segment_id - 1)) AS mask FROM m GROUP BY customer_id),
i AS (SELECT c.mask, c.ids, count(held.mask) AS n FROM c LEFT JOIN held ON CAST(held.mask AS BIGINT) & c.mask = c.mask
      GROUP BY ALL)
SELECT array_to_string(i.ids, '+') AS combination, CAST(u.s AS INTEGER) AS segment_id, i.n AS intersection, z.n AS size,
       i.n / nullif(z.n, 0) AS share
FROM i, unnest(i.ids) u(s) JOIN i z ON z.mask = 1 << (u.s - 1) WHERE len(i.ids) > 1
"""
