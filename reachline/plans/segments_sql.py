"""Reference SQL (DuckDB dialect) for audience exports, written from their
definition and used by the tests."""

from reachline.operators.profiles import ATTRIBUTE_FIELDS
from reachline.plans.profiles_sql import ATTRS_BODY, PROFILES_CTE

_ATTRIBUTE_COLUMNS = ",\n  ".join(
    f"max(attribute_value) FILTER (WHERE attribute_name = '{n}') AS {n}" for n in sorted(ATTRIBUTE_FIELDS))

AUDIENCE_ATTRIBUTE_EXPORT_SQL = f"""
WITH {PROFILES_CTE}, {ATTRS_BODY},
members AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS external_id FROM segment_members WHERE segment_id = 1),
core AS (SELECT external_id, email, phone, first_name, last_name FROM profiles
         WHERE external_id IN (SELECT external_id FROM members)),
wide AS (SELECT external_id,
  {_ATTRIBUTE_COLUMNS}
  FROM attrs WHERE external_id IN (SELECT external_id FROM members) GROUP BY external_id)
SELECT * FROM core LEFT JOIN wide USING (external_id)
"""
