"""Reference SQL (DuckDB dialect) for field mapping and destination payloads,
written from their definitions and used by the tests."""

MAPPED_CTE = """
mapped AS (
  SELECT DISTINCT record_id, trim(customer_id) AS external_id, lower(email) AS email, trim(first_name) AS first_name,
    upper(city) AS home_city, TRY_CAST(trim(lifetime_value) AS DOUBLE) AS ltv,
    CASE WHEN is_subscribed IS NULL THEN NULL ELSE lower(trim(is_subscribed)) IN ('true', '1', 'yes') END
      AS email_subscribe,
    NULL::VARCHAR AS loyalty_tier
  FROM customer_records
)"""

MAP_FIELDS_SQL = f"WITH {MAPPED_CTE} SELECT * FROM mapped"

PAYLOAD_ATTRIBUTES_SQL = f"""
WITH {MAPPED_CTE},
p AS (SELECT *, COALESCE(external_id <> '', false) AS has_id, COALESCE(email <> '', false) AS has_email,
             CASE WHEN isnan(ltv) THEN NULL ELSE ltv END AS ltv_json FROM mapped)
SELECT record_id, CASE WHEN has_id OR has_email THEN 'ok' ELSE 'rejected_no_identity' END AS status,
  CASE WHEN has_id THEN json_object('external_id', external_id, 'email', email, 'first_name', first_name,
                                    'home_city', home_city, 'ltv', ltv_json, 'email_subscribe', email_subscribe,
                                    'loyalty_tier', loyalty_tier)
       WHEN has_email THEN json_object('email', email, 'first_name', first_name, 'home_city', home_city,
                                       'ltv', ltv_json, 'email_subscribe', email_subscribe,
                                       'loyalty_tier', loyalty_tier) END AS payload
FROM p
"""

PAYLOAD_SUBSCRIBERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM customer_records),
p AS (SELECT record_id, phone, lower(email) AS email, trim(customer_id) AS external_id, first_name, last_name, city,
             lifetime_value, COALESCE(phone <> '', false) AS has_phone, COALESCE(email <> '', false) AS has_email,
             nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits
      FROM r)
SELECT record_id, CASE WHEN has_phone OR has_email THEN 'ok' ELSE 'rejected_no_contact' END AS status,
  CASE WHEN has_phone OR has_email THEN json_object(
    'phone', CASE WHEN has_phone THEN
               CASE WHEN digits IS NULL THEN NULL WHEN length(digits) = 10 THEN '+1' || digits ELSE '+' || digits END
             ELSE phone END,
    'email', email, 'externalId', external_id, 'firstName', first_name, 'lastName', last_name,
    'customAttributes', json_object('home_city', city, 'ltv', lifetime_value))::VARCHAR END AS payload
FROM p
"""

PAYLOAD_IDENTIFY_TRACK_SQL = f"""
WITH {MAPPED_CTE},
t AS (SELECT record_id, external_id,
        '{{' || array_to_string(list_filter([
          CASE WHEN email IS NOT NULL THEN '"email":' || to_json(email) END,
          CASE WHEN first_name IS NOT NULL THEN '"first_name":' || to_json(first_name) END,
          CASE WHEN home_city IS NOT NULL THEN '"home_city":' || to_json(home_city) END,
          CASE WHEN ltv IS NOT NULL AND CAST(ltv AS VARCHAR) NOT ILIKE '%nan%' THEN '"ltv":' || to_json(ltv) END,
          CASE WHEN email_subscribe IS NOT NULL THEN '"email_subscribe":' || to_json(email_subscribe) END,
          CASE WHEN loyalty_tier IS NOT NULL THEN '"loyalty_tier":' || to_json(loyalty_tier) END],
          lambda x: x IS NOT NULL), ',') || '}}' AS traits
      FROM mapped WHERE external_id IS NOT NULL AND external_id <> '')
SELECT record_id, 'identify' AS kind,
  '{{"type":"identify","userId":' || to_json(external_id) || ',"traits":' || traits || '}}' AS item FROM t
UNION ALL
SELECT record_id, 'track',
  '{{"type":"track","userId":' || to_json(external_id) || ',"event":"audience_synced","properties":' || traits || '}}'
FROM t
"""
