"""Reference SQL (DuckDB dialect) for profile versions and segment migration."""

from footfall.plans.exports_sql import INGEST_PROFILE_EXPORTS_SQL, UPSERT_PROFILES_SQL
from footfall.plans.segments_sql import LABEL_PROFILES_SQL, label_profiles_sql

PROFILE_HISTORY_SQL = f"""
WITH s AS (
  SELECT DISTINCT customer_id, NULL::TIMESTAMPTZ AS valid_from, gender, age, annual_income_k, spending_score
  FROM shoppers
  UNION ALL
  SELECT customer_id, exported_at, gender, age, annual_income_k, spending_score
  FROM ({INGEST_PROFILE_EXPORTS_SQL}) e
  QUALIFY row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY file_name DESC, line_no DESC) = 1
), c AS (
  SELECT *, row_number() OVER w > 1
         AND gender IS NOT DISTINCT FROM lag(gender) OVER w AND age IS NOT DISTINCT FROM lag(age) OVER w
         AND annual_income_k IS NOT DISTINCT FROM lag(annual_income_k) OVER w
         AND spending_score IS NOT DISTINCT FROM lag(spending_score) OVER w AS same
  FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, gender, age, annual_income_k, spending_score
FROM c WHERE NOT same WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

SEGMENT_MIGRATION_SQL = f"""
SELECT b.segment AS segment_before, a.segment AS segment_after, count(*) AS customers,
       count(*) FILTER (WHERE b.customer_id IS NULL) AS new_customers
FROM ({label_profiles_sql(f'({UPSERT_PROFILES_SQL})')}) a LEFT JOIN ({LABEL_PROFILES_SQL}) b USING (customer_id)
GROUP BY b.segment, a.segment
"""
