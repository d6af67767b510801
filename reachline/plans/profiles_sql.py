"""Reference SQL (DuckDB dialect) for the profile and rule queries, written
from their definitions and used by the tests."""

ACCEPTED_CTE = """
acc AS (
  SELECT DISTINCT * EXCLUDE (customer_id), trim(customer_id) AS external_id FROM customer_records
  WHERE customer_id IS NOT NULL AND trim(customer_id) NOT IN ('', '0')
)"""

PROFILES_CTE = f"""
{ACCEPTED_CTE},
profiles AS (
  SELECT external_id,
    arg_max(email, (updated_at, record_id)) FILTER (WHERE email IS NOT NULL AND email <> '') AS email,
    arg_max(phone, (updated_at, record_id)) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS phone,
    arg_max(first_name, (updated_at, record_id)) FILTER (WHERE first_name IS NOT NULL AND first_name <> '') AS first_name,
    arg_max(last_name, (updated_at, record_id)) FILTER (WHERE last_name IS NOT NULL AND last_name <> '') AS last_name,
    min(updated_at) AS first_record_at, max(updated_at) AS last_record_at,
    count(DISTINCT record_id) AS records, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS last_synced_at
  FROM acc GROUP BY external_id
)"""

UPSERT_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

LINK_IDENTITIES_SQL = f"""
WITH {ACCEPTED_CTE},
s AS (SELECT external_id, COALESCE(nullif(lower(trim(source)), ''), 'unknown') AS source, updated_at, record_id FROM acc),
firsts AS (SELECT external_id, arg_min(source, (updated_at, record_id)) AS first_source,
                  count(DISTINCT source) AS n FROM s GROUP BY external_id)
SELECT DISTINCT s.external_id, s.source, s.external_id AS identity_value, s.source = f.first_source AS is_primary,
       CAST(greatest(f.n, 1) AS INTEGER) AS source_count
FROM s JOIN firsts f USING (external_id)
"""

NORMALIZE_CONTACTS_SQL = """
SELECT DISTINCT record_id, nullif(lower(trim(email)), '') AS email_norm,
  nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
  CASE WHEN nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') IS NULL THEN NULL
       WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace(phone, '[^0-9]', '', 'g')
       ELSE '+' || regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_delivery
FROM customer_records
"""

SYNC_AUDIT_EVENTS_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT record_id, external_id, 'synced_from_source' AS event_type,
  CASE WHEN row_number() OVER (PARTITION BY external_id ORDER BY updated_at, record_id) = 1
       THEN 'created' ELSE 'updated' END AS action,
  'crm' AS source, 'sync-1' AS run_id, updated_at AS occurred_at
FROM acc
"""

SUPPORT_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT trim(customer_id) AS customer_key, ticket_id, sentiment FROM support_tickets
           WHERE customer_id IS NOT NULL AND trim(customer_id) <> ''),
n AS (SELECT customer_key, count(DISTINCT ticket_id) AS tickets FROM t GROUP BY 1),
s AS (SELECT customer_key, sentiment, count(DISTINCT ticket_id) AS c, min(ticket_id) AS f FROM t
      WHERE sentiment IS NOT NULL AND sentiment <> '' GROUP BY 1, 2),
top AS (SELECT customer_key, arg_min(sentiment, (-c, f)) AS top_sentiment FROM s GROUP BY 1)
SELECT n.customer_key, n.tickets, top.top_sentiment FROM n LEFT JOIN top USING (customer_key)
"""

RULE_EQUALITY_SQL = f"WITH {PROFILES_CTE} SELECT external_id FROM profiles WHERE last_name = 'Fenwick'"

RULE_TEXT_SQL = f"WITH {PROFILES_CTE} SELECT external_id FROM profiles WHERE email ILIKE '%@example.net'"

RULE_LIST_SQL = f"""WITH {PROFILES_CTE}
SELECT external_id FROM profiles WHERE first_name IN ('Zoë', 'Søren', 'Keiko')"""

SCD2_HISTORY_SQL = f"""
WITH {ACCEPTED_CTE},
o AS (SELECT external_id AS customer_id, record_id, updated_at, address, city, state, country,
        CASE WHEN row_number() OVER w = 1 THEN 1
             WHEN address IS NOT DISTINCT FROM lag(address) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w
              AND state IS NOT DISTINCT FROM lag(state) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w
             THEN 0 ELSE 1 END AS new_version
      FROM acc WINDOW w AS (PARTITION BY external_id ORDER BY updated_at, record_id)),
v AS (SELECT *, sum(new_version) OVER (PARTITION BY customer_id ORDER BY updated_at, record_id) AS version FROM o),
g AS (SELECT customer_id, CAST(version AS INTEGER) AS version, first(address) AS address, first(city) AS city,
             first(state) AS state, first(country) AS country, min(updated_at) AS effective_from
      FROM v GROUP BY customer_id, version)
SELECT *, COALESCE(lead(effective_from) OVER (PARTITION BY customer_id ORDER BY version),
                   TIMESTAMPTZ '9999-12-31 00:00:00+00') AS effective_to,
       lead(effective_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM g
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH {PROFILES_CTE},
known AS (SELECT CAST(external_id AS BIGINT) AS customer_id FROM profiles
          WHERE regexp_full_match(external_id, '[0-9]+') AND CAST(external_id AS BIGINT) > 0)
SELECT o.customer_id, count(*) AS order_count,
  round(sum(CASE WHEN total_price_usd IS NULL OR isnan(total_price_usd) THEN 0 ELSE total_price_usd END), 2)
    AS lifetime_value
FROM shop_orders o JOIN known k USING (customer_id) GROUP BY o.customer_id
"""

ATTRS_BODY = """
attr_long AS (
  SELECT external_id, record_id, updated_at, name, value FROM (
    SELECT external_id, record_id, updated_at,
      [('gender', gender), ('dob', dob), ('signup_date', signup_date), ('address', address), ('city', city),
       ('state', state), ('country', country), ('latitude', CAST(latitude AS VARCHAR)),
       ('longitude', CAST(longitude AS VARCHAR)), ('is_subscribed', is_subscribed),
       ('lifetime_value', lifetime_value), ('source', source)] AS kv
    FROM acc), LATERAL (SELECT unnest(kv, recursive := true)) AS u(name, value)
  WHERE value IS NOT NULL
),
attrs AS (
  SELECT external_id, name AS attribute_name, arg_max(value, (updated_at, record_id)) AS attribute_value,
    CASE WHEN name IN ('latitude', 'longitude') THEN 'number' ELSE 'string' END AS attribute_type,
    CAST(1 AS INTEGER) AS source_connection_id, max(updated_at) AS updated_at
  FROM attr_long GROUP BY external_id, name
)"""

ATTRS_CTE = f"{ACCEPTED_CTE}, {ATTRS_BODY}"

UPSERT_ATTRIBUTES_SQL = f"WITH {ATTRS_CTE} SELECT * FROM attrs"

CUSTOMERS_BY_SOURCE_SQL = f"""
WITH {ACCEPTED_CTE},
s AS (SELECT external_id, COALESCE(nullif(lower(trim(source)), ''), 'unknown') AS source FROM acc)
SELECT external_id, CAST(count(DISTINCT source) AS INTEGER) AS source_count FROM s
WHERE external_id IN (SELECT external_id FROM s WHERE source = 'pos') GROUP BY external_id
"""

SCD2_CURRENT_SQL = f"""
WITH h AS ({SCD2_HISTORY_SQL})
SELECT customer_id, version, address, city, state, country, effective_from, true AS is_current FROM h
WHERE effective_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' OR is_current
"""

INCREMENTAL_SCAN_SQL = """
SELECT *, max(updated_at) OVER () AS next_checkpoint FROM customer_records
WHERE updated_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

RULE_BOOLEAN_SQL = f"""
WITH {ATTRS_CTE}
SELECT external_id, attribute_value FROM attrs
WHERE attribute_name = 'is_subscribed' AND attribute_value IN ('true', 'True', '1', 'yes', 'Yes')
"""

RULE_EMPTY_SQL = f"""
WITH {ATTRS_CTE}
SELECT external_id FROM attrs WHERE attribute_name = 'dob' AND (attribute_value IS NULL OR attribute_value = '')
"""

AUDIENCE_RULES_SQL = f"""
WITH {PROFILES_CTE}, {ATTRS_BODY}
SELECT p.external_id FROM profiles p
WHERE p.email ILIKE '%@example.org'
  AND EXISTS (SELECT 1 FROM attrs a WHERE a.external_id = p.external_id AND a.attribute_name = 'lifetime_value'
              AND NOT isnan(TRY_CAST(trim(a.attribute_value) AS DOUBLE))
              AND TRY_CAST(trim(a.attribute_value) AS DOUBLE) > 100)
  AND EXISTS (SELECT 1 FROM attrs a WHERE a.external_id = p.external_id AND a.attribute_name = 'country'
              AND a.attribute_value <> 'US')
"""

AUDIENCE_ATTRIBUTE_MATCH_SQL = """
SELECT DISTINCT customer_id FROM customer_attributes a
WHERE EXISTS (SELECT 1 FROM customer_attributes b WHERE b.customer_id = a.customer_id
              AND b.attribute_name = 'loyalty_tier' AND b.attribute_value = 'silver')
  AND EXISTS (SELECT 1 FROM customer_attributes b WHERE b.customer_id = a.customer_id
              AND b.attribute_name = 'total_orders' AND NOT isnan(TRY_CAST(trim(b.attribute_value) AS DOUBLE))
              AND TRY_CAST(trim(b.attribute_value) AS DOUBLE) >= 5)
"""

PSEUDONYMIZE_SQL = f"""
WITH {PROFILES_CTE}
SELECT CASE WHEN external_id IS NULL THEN NULL ELSE 'anon_' || left(sha256('pepper-2025:' || external_id), 12) END
         AS anon_id,
       first_name, last_name, first_record_at, last_record_at, records, last_synced_at
FROM profiles
"""

CUSTOMER_SEARCH_SQL = f"""
WITH {PROFILES_CTE},
m AS (SELECT * FROM profiles
      WHERE COALESCE(contains(lower(external_id), 'fenwick'), false) OR COALESCE(contains(lower(email), 'fenwick'), false)
         OR COALESCE(contains(lower(phone), 'fenwick'), false) OR COALESCE(contains(lower(first_name), 'fenwick'), false)
         OR COALESCE(contains(lower(last_name), 'fenwick'), false)),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY last_record_at DESC NULLS LAST, external_id) AS INTEGER) AS position,
             count(*) OVER () AS total FROM m)
SELECT external_id, email, first_name, last_name, last_record_at, position, total FROM r
WHERE position BETWEEN 51 AND 100
"""

CUSTOMER_STORE_DISTANCE_SQL = """
WITH loc AS (
  SELECT CAST(trim(customer_id) AS BIGINT) AS customer_id,
         arg_max(latitude, (updated_at, record_id)) AS lat, arg_max(longitude, (updated_at, record_id)) AS lon
  FROM customer_records
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND TRY_CAST(trim(customer_id) AS BIGINT) > 0
    AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1
),
pairs AS (SELECT DISTINCT o.customer_id, o.store_id FROM shop_orders o JOIN stores s USING (store_id)
          WHERE o.customer_id IS NOT NULL)
SELECT p.customer_id, p.store_id,
  2 * 3961 * asin(sqrt(pow(sin(radians(s.latitude - l.lat) / 2), 2)
    + cos(radians(l.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - l.lon) / 2), 2))) AS distance_mi,
  2 * 3961 * asin(sqrt(pow(sin(radians(s.latitude - l.lat) / 2), 2)
    + cos(radians(l.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - l.lon) / 2), 2))) * 1.60934
    AS distance_km
FROM pairs p JOIN loc l USING (customer_id) JOIN stores s USING (store_id)
"""

TITLE_CASE = """array_to_string(list_transform(range(1, length({s}) + 1), lambda i: CASE WHEN i = 1
  OR NOT regexp_matches(substring({s}, i - 1, 1), '^\\pL$') THEN upper(substring({s}, i, 1))
  ELSE lower(substring({s}, i, 1)) END), '')"""

DATE_ANY = """COALESCE(
  CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN try_strptime({s}, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match({s}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN try_strptime({s}, '%Y/%d/%m') END,
  CASE WHEN regexp_full_match({s}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN try_strptime({s}, '%Y/%m/%d') END,
  CASE WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({s}, '%d/%m/%Y') END,
  CASE WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({s}, '%m/%d/%Y') END,
  CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
       THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END)"""

CUSTOMER_FILE_IMPORT_SQL = f"""
WITH {ACCEPTED_CTE},
f AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY record_id) = 1),
c AS (SELECT external_id, regexp_replace(trim(first_name), '\\s+', ' ', 'g') AS fn,
             regexp_replace(trim(last_name), '\\s+', ' ', 'g') AS ln, email, phone, trim(signup_date) AS sd,
             (CASE WHEN trim(gender) <> '' THEN 1 ELSE 0 END) + (CASE WHEN trim(dob) <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN trim(signup_date) <> '' THEN 1 ELSE 0 END) + (CASE WHEN trim(address) <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN trim(city) <> '' THEN 1 ELSE 0 END) + (CASE WHEN trim(state) <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN trim(country) <> '' THEN 1 ELSE 0 END) + (CASE WHEN trim(source) <> '' THEN 1 ELSE 0 END)
             AS kept_attributes
      FROM f)
SELECT external_id,
  COALESCE({TITLE_CASE.format(s="fn")}, '') AS first_name,
  COALESCE({TITLE_CASE.format(s="ln")}, '') AS last_name,
  nullif(lower(trim(email)), '') AS email, nullif(trim(phone), '') AS phone,
  CAST({DATE_ANY.format(s="sd")} AS DATE) AS signup_date,
  CAST(kept_attributes AS INTEGER) AS kept_attributes
FROM c
"""

UNIFY_EVENTS_SQL = f"""
WITH {PROFILES_CTE},
known AS (SELECT CAST(external_id AS BIGINT) AS customer_id FROM profiles
          WHERE regexp_full_match(external_id, '[0-9]+') AND CAST(external_id AS BIGINT) > 0),
o AS (SELECT customer_id, 'order_placed' AS event_type, 'commerce' AS event_category,
             CAST(order_id AS VARCHAR) AS source_id, created_at AS occurred_at
      FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM known)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) <= 10),
tk AS (SELECT DISTINCT ticket_id, trim(customer_id) AS k, trim(ticket_created) AS tc FROM support_tickets),
t AS (SELECT k2.customer_id, 'support_ticket', 'support', tk.ticket_id,
             CAST(CAST({DATE_ANY.format(s="tk.tc")} AS DATE) AS TIMESTAMPTZ)
      FROM tk JOIN known k2 ON tk.k = CAST(k2.customer_id AS VARCHAR)),
cl AS (SELECT customer_id, event_id, min(occurred_at) AS occurred_at FROM web_events
       WHERE lower(event_type) = 'click' AND customer_id IN (SELECT customer_id FROM known) GROUP BY 1, 2),
c AS (SELECT customer_id, 'web_click', 'engagement', event_id, occurred_at FROM cl
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY occurred_at, event_id) <= 5)
SELECT * FROM o UNION ALL SELECT * FROM t UNION ALL SELECT * FROM c
"""

AUDIENCE_MEMBERSHIPS_SQL = f"""
WITH {PROFILES_CTE},
ltv AS (SELECT external_id, arg_max(lifetime_value, (updated_at, record_id)) AS v FROM acc
        WHERE lifetime_value IS NOT NULL GROUP BY 1),
view AS (SELECT p.external_id, p.email,
                CASE WHEN isnan(TRY_CAST(regexp_replace(l.v, '[,\\s]', '', 'g') AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(regexp_replace(l.v, '[,\\s]', '', 'g') AS DOUBLE) END AS ltv
         FROM profiles p LEFT JOIN ltv l USING (external_id)),
defs AS (SELECT segment_id, upper(json_extract_string(filter_config, '$.logic')) AS logic,
                CAST(json_extract_string(filter_config, '$.filters[0].value') AS DOUBLE) AS min_ltv,
                json_extract_string(filter_config, '$.filters[1].value') AS domain
         FROM audience_defs WHERE status = 'active' AND source_type = 'legacy' AND filter_config IS NOT NULL)
SELECT CAST(d.segment_id AS INTEGER) AS segment_id, v.external_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS computed_at
FROM defs d, view v
WHERE CASE WHEN d.logic = 'OR'
           THEN COALESCE(v.ltv > d.min_ltv, false) OR COALESCE(v.email ILIKE '%' || d.domain, false)
           ELSE COALESCE(v.ltv > d.min_ltv, false) AND COALESCE(v.email ILIKE '%' || d.domain, false) END
"""

SAVED_RULE_AUDIENCES_SQL = f"""
WITH {ATTRS_CTE},
people AS ({UPSERT_PROFILES_SQL}),
a AS (SELECT external_id, attribute_name AS name, attribute_value AS v,
             CASE WHEN NOT isnan(TRY_CAST(trim(attribute_value) AS DOUBLE)) THEN TRY_CAST(trim(attribute_value) AS DOUBLE) END AS n
      FROM attrs)
SELECT 1 AS audience, external_id FROM a WHERE name = 'lifetime_value' AND v <> ''
  AND external_id IN (SELECT external_id FROM a WHERE name = 'country' AND v IN ('US', 'CA'))
UNION ALL SELECT 2, external_id FROM a WHERE name = 'lifetime_value' AND n BETWEEN 100 AND 500
UNION ALL SELECT 3, external_id FROM a WHERE name = 'city' AND (v ILIKE 'ta%' OR v NOT ILIKE '%e%')
UNION ALL SELECT 4, external_id FROM a JOIN people USING (external_id)
  WHERE name = 'is_subscribed' AND v IN ('false', 'False', '0', 'no', 'No') AND phone <> ''
UNION ALL SELECT 5, external_id FROM people WHERE last_record_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 90 DAY
UNION ALL SELECT 6, external_id FROM a WHERE name = 'source' AND v NOT IN ('pos', 'import_csv')
"""

NEAREST_STORE_SQL = """
WITH loc AS (
  SELECT CAST(trim(customer_id) AS BIGINT) AS customer_id,
         arg_max(latitude, (updated_at, record_id)) AS lat, arg_max(longitude, (updated_at, record_id)) AS lon
  FROM customer_records
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND TRY_CAST(trim(customer_id) AS BIGINT) > 0
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY 1
),
d AS (SELECT customer_id, store_id, 2 * 3961 * asin(sqrt(pow(sin(radians(s.latitude - l.lat) / 2), 2)
        + cos(radians(l.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - l.lon) / 2), 2))) * 1.60934 AS km
      FROM loc l, stores s
      WHERE opened_on <= DATE '2025-07-01' AND (closed_on IS NULL OR closed_on > DATE '2025-07-01')
        AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180)
SELECT customer_id, arg_min(store_id, (km, store_id)) AS store_id, min(km) AS distance_km FROM d GROUP BY 1
"""
