"""Reference SQL (DuckDB dialect) stating what the jobs on visitors return."""

from footfall.plans.monitoring_sql import LOCATED_SIGHTINGS_SQL
from footfall.plans.sightings_sql import DECODE_SIGHTINGS_SQL

RETURNING_VISITORS_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week
           FROM ({DECODE_SIGHTINGS_SQL}) d WHERE event_time IS NOT NULL),
f AS (SELECT customer_id, week, min(week) OVER (PARTITION BY customer_id) AS first_week FROM s),
n AS (SELECT first_week, count(DISTINCT customer_id) AS everyone FROM f GROUP BY first_week)
SELECT first_week, CAST(date_diff('day', first_week, week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS customers, count(*) / any_value(everyone) AS share
FROM f JOIN n USING (first_week) GROUP BY ALL
"""

ZONE_SALES_SQL = f"""
WITH s AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ({LOCATED_SIGHTINGS_SQL}) z),
p AS (SELECT DISTINCT *, CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS day FROM purchases),
r AS (SELECT p.*, s.zone, row_number() OVER (
          PARTITION BY p.purchase_id
          ORDER BY s.event_time DESC, s.ingest_time DESC, s.kafka_partition DESC, s.kafka_offset DESC) AS n
      FROM p LEFT JOIN s ON s.customer_id = p.customer_id AND s.day = p.day AND s.event_time <= p.purchased_at),
u AS (SELECT zone, day, customer_id AS seen, NULL AS purchase_id, NULL AS customer_id, NULL AS amount_cents FROM s
      UNION ALL
      SELECT zone, day, NULL, purchase_id, customer_id, amount_cents FROM r WHERE n = 1),
t AS (SELECT zone, day, count(DISTINCT seen) AS visitors, count(purchase_id) AS receipts,
             count(DISTINCT CASE WHEN amount_cents > 0 THEN customer_id END) AS buyers,
             CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS sales_cents
      FROM u GROUP BY zone, day)
SELECT *, CASE WHEN zone IS NOT NULL THEN buyers / visitors END AS conversion FROM t
"""
