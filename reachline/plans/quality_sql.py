"""Reference SQL (DuckDB dialect) for the data tests and simple table
reports, written from their definitions and used by the tests."""

CHECK_NOT_NULL_SQL = """
SELECT order_id, customer_id, processed_at FROM shop_orders WHERE customer_id IS NULL OR processed_at IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT record_id, count(*) AS occurrences FROM customer_records WHERE record_id IS NOT NULL
GROUP BY record_id HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT order_id, count(*) AS lines FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
"""

CHECK_VALUES_SQL = """
SELECT financial_status AS value, count(*) AS rows FROM shop_orders
WHERE financial_status IS NOT NULL AND financial_status NOT IN
  ('paid', 'partially_paid', 'partially_refunded', 'refunded', 'authorized', 'pending', 'voided')
GROUP BY 1
"""

CHECK_RANGE_SQL = "SELECT line_id, quantity FROM order_lines WHERE quantity < 1 OR quantity > 100"

CHECK_EXPRESSION_SQL = """
SELECT line_id, gross_sales_usd, total_discounts_usd, duties_usd FROM order_lines
WHERE NOT (total_discounts_usd + COALESCE(duties_usd, 0) <= gross_sales_usd)
"""

CHECK_NOT_BLANK_SQL = "SELECT record_id, email FROM customer_records WHERE trim(email) = ''"

CHECK_COMPLETENESS_SQL = """
SELECT source, count(email) / count(*) AS share, count(*) AS rows FROM customer_records GROUP BY source
HAVING count(email) / count(*) < 0.9 OR count(email) / count(*) > 1 OR count(email) = 0
"""

CHECK_NOT_CONSTANT_SQL = """
SELECT job_kind, job_id, max(status) AS status, count(*) AS runs FROM job_runs GROUP BY job_kind, job_id
HAVING count(DISTINCT status) = 1
"""

CHECK_CARDINALITY_SQL = """
WITH a AS (SELECT customer_id, count(*) AS count_a FROM customer_attributes GROUP BY 1),
     b AS (SELECT customer_id, count(*) AS count_b FROM consent_changes GROUP BY 1)
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, COALESCE(count_a, 0) AS count_a,
       COALESCE(count_b, 0) AS count_b
FROM a FULL JOIN b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE COALESCE(count_a, 0) <> COALESCE(count_b, 0)
"""

CHECK_RECENCY_SQL = """
SELECT source, max(updated_at) AS newest FROM customer_records GROUP BY source
HAVING max(updated_at) < TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 30 DAY
"""

CHECK_SEQUENCE_SQL = """
WITH d AS (SELECT DISTINCT store_id, (processed_at AT TIME ZONE 'UTC')::DATE AS day FROM shop_orders
           WHERE store_id IS NOT NULL AND processed_at IS NOT NULL),
l AS (SELECT store_id, day, lag(day) OVER (PARTITION BY store_id ORDER BY day) AS previous_day FROM d)
SELECT * FROM l WHERE previous_day IS NOT NULL AND day <> previous_day + 1
"""

QUALIFYING_ORDERS_SQL = """
SELECT order_id, customer_id, processed_at, total_price_usd FROM shop_orders
WHERE processed_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2025-05-08 00:00:00+00'
  AND cancelled_at IS NULL AND NOT COALESCE(test, false)
  AND financial_status IN ('paid', 'partially_paid', 'partially_refunded', 'authorized')
"""

VALUE_FREQUENCIES_SQL = """
SELECT source AS value, count(*) AS rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, source ASC NULLS FIRST) AS INTEGER) AS position
FROM web_events GROUP BY source
"""

PIVOT_TABLE_SQL = """
SELECT source_name_adj,
  CAST(sum(CASE WHEN financial_status = 'paid' THEN 1 ELSE 0 END) AS BIGINT) AS paid,
  CAST(sum(CASE WHEN financial_status = 'pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending,
  CAST(sum(CASE WHEN financial_status = 'refunded' THEN 1 ELSE 0 END) AS BIGINT) AS refunded
FROM shop_orders GROUP BY source_name_adj
"""

VALUE_HISTOGRAM_SQL = """
SELECT CASE WHEN total_price_usd IS NULL THEN NULL WHEN total_price_usd < 0 THEN 0 WHEN total_price_usd >= 500 THEN 11
            ELSE CAST(floor(total_price_usd / 50) AS BIGINT) + 1 END AS bucket, count(*) AS rows
FROM shop_orders GROUP BY 1
"""

CALENDAR_SPINE_SQL = """
WITH days AS (SELECT (DATE '2025-06-01' + CAST(i AS INTEGER))::DATE AS day FROM range(30) t(i))
SELECT d.day, (SELECT count(*) FROM shop_orders o WHERE (o.processed_at AT TIME ZONE 'UTC')::DATE = d.day) AS orders
FROM days d
"""

DAILY_TRAFFIC_SQL = """
WITH days AS (SELECT (DATE '2025-06-17' + CAST(i AS INTEGER))::DATE AS day FROM range(14) t(i)),
e AS (SELECT (occurred_at AT TIME ZONE 'UTC')::DATE AS day, lower(trim(event_type)) AS k, session_id, event_id
      FROM web_events)
SELECT d.day,
  (SELECT count(DISTINCT session_id) FROM e WHERE e.day = d.day AND k = 'page_view') AS sessions,
  (SELECT count(DISTINCT event_id) FROM e WHERE e.day = d.day AND k = 'lead_submit') AS leads
FROM days d
"""

LATEST_RUN_PER_JOB_SQL = """
SELECT job_kind, job_id, run_id, status, started_at, completed_at, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY job_kind, job_id ORDER BY started_at DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY job_kind, job_id) AS runs
  FROM job_runs) WHERE rn = 1
"""

SYNC_JOB_SUMMARY_SQL = """
SELECT job_id, arg_max(run_id, (started_at, run_id)) AS latest_run_id,
  arg_max(status, (started_at, run_id)) AS latest_status, max(started_at) AS latest_started_at,
  CAST(COALESCE(sum(rows_synced) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS rows_synced,
  count(*) AS runs
FROM job_runs WHERE job_kind = 'sync' GROUP BY job_id
"""

ACTIVATION_PERFORMANCE_SQL = """
SELECT job_id, count(*) AS total_runs, count(*) FILTER (WHERE status = 'completed') AS completed_runs,
  count(*) FILTER (WHERE status = 'failed') AS failed_runs, CAST(COALESCE(sum(rows_read), 0) AS BIGINT) AS customers,
  CAST(COALESCE(sum(rows_synced), 0) AS BIGINT) AS synced,
  CAST(COALESCE(sum(rows_failed), 0) AS BIGINT) AS failed_customers,
  max(started_at) AS last_started_at, max(completed_at) AS last_completed_at,
  arg_max(destination_type, (started_at, run_id)) AS destination_type
FROM job_runs WHERE job_kind = 'activation' GROUP BY job_id
"""

AUDIENCE_MEMBERSHIP_DELTA_SQL = """
WITH c AS (SELECT segment_id, computed_at, dense_rank() OVER (PARTITION BY segment_id ORDER BY computed_at DESC) AS r
           FROM (SELECT DISTINCT segment_id, computed_at FROM segment_members)),
m AS (SELECT DISTINCT s.segment_id, s.customer_id, c.r FROM segment_members s JOIN c USING (segment_id, computed_at)
      WHERE c.r <= 2),
cur AS (SELECT segment_id, customer_id FROM m WHERE r = 1),
prev AS (SELECT segment_id, customer_id FROM m WHERE r = 2)
SELECT segment_id, customer_id, 'add' AS action FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
UNION ALL
SELECT segment_id, customer_id, 'remove' FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
"""

AUDIENCE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT segment_id, customer_id FROM segment_members
           WHERE segment_id IN (SELECT segment_id FROM audience_defs)),
s AS (SELECT segment_id, count(*) AS size FROM m GROUP BY 1),
p AS (SELECT a.segment_id AS seg_a, b.segment_id AS seg_b, count(*) AS intersection
      FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.segment_id < b.segment_id GROUP BY 1, 2)
SELECT seg_a, seg_b, sa.size AS size_a, sb.size AS size_b, intersection,
  intersection / sa.size AS share_a, intersection / sb.size AS share_b,
  intersection / (sa.size + sb.size - intersection) AS jaccard
FROM p JOIN s sa ON sa.segment_id = seg_a JOIN s sb ON sb.segment_id = seg_b
"""

# Columns of the two profiled tables, with how each is turned into text
# (timestamps as 'yyyy-MM-dd HH:mm:ss[.ffffff]' in UTC, doubles as shortest text).
_PROFILED = {
    "customer_records": ["record_id", "customer_id", "first_name", "last_name", "email", "phone", "gender", "dob",
                         "signup_date", "address", "city", "state", "country", "latitude", "longitude",
                         "is_subscribed", "lifetime_value", "source", "updated_at"],
    "support_tickets": ["ticket_id", "customer_id", "issue_type", "sentiment", "ticket_created",
                        "resolution_time_hours", "support_agent", "notes"],
}


def _text(col: str) -> str:
    if col == "updated_at":
        return (f"regexp_replace(strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '\\\\.?0+$', '')")
    return f"trim(CAST({col} AS VARCHAR))"


def _profile_table_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        t = _text(c)
        ne = f"({t} IS NOT NULL AND {t} <> '')"
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE {ne}) AS non_empty,
  CASE WHEN count(*) FILTER (WHERE {ne}) = 0 THEN 'string'
       WHEN bool_and(lower({t}) IN ('true', 'false', '1', '0', 'yes', 'no')) FILTER (WHERE {ne}) THEN 'boolean'
       WHEN bool_and(regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?$')
                     AND TRY_CAST(left({t}, 10) AS DATE) IS NOT NULL) FILTER (WHERE {ne}) THEN 'date'
       WHEN bool_and(regexp_matches({t}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')) FILTER (WHERE {ne}) THEN 'number'
       ELSE 'string' END AS apparent_type
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_profile_table_sql(t, cols) for t, cols in _PROFILED.items())
