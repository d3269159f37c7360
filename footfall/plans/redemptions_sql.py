"""Reference SQL (DuckDB dialect) for the reports on redeemed offers and their effect."""

from footfall.plans.offers_sql import NEARBY_OFFERS_SQL, scored_sightings_sql

ATTRIBUTE_REDEMPTIONS_SQL = f"""
WITH o AS (
  SELECT n.*, m.ingest_time FROM ({NEARBY_OFFERS_SQL}) n
  JOIN (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time FROM sighting_log) m
    USING (kafka_partition, kafka_offset)
), c AS (
  SELECT r.*, o.kafka_partition, o.kafka_offset, o.sensor_id, o.event_time AS offered_at,
         count(o.kafka_offset) OVER (PARTITION BY r.redemption_id) AS offers_before,
         row_number() OVER (PARTITION BY r.redemption_id ORDER BY o.event_time DESC, o.ingest_time DESC,
                            o.kafka_partition DESC, o.kafka_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM offer_redemptions) r
  LEFT JOIN o ON o.customer_id = r.customer_id AND o.offer = r.offer AND o.event_time <= r.redeemed_at
)
SELECT redemption_id, customer_id, offer, redeemed_at, offers_before, kafka_partition, kafka_offset,
       sensor_id, offered_at, CAST(epoch_us(redeemed_at) - epoch_us(offered_at) AS DOUBLE) / 1e6 AS delay_seconds
FROM c WHERE rn = 1
"""

OFFER_UPLIFT_SQL = f"""
WITH s AS (
  SELECT n.*, m.ingest_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ({scored_sightings_sql('true')}) n
  JOIN (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time FROM sighting_log) m
    USING (kafka_partition, kafka_offset)
  WHERE event_time IS NOT NULL
), u AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, day) AS n,
         row_number() OVER (PARTITION BY customer_id, day ORDER BY distance > 100, event_time, ingest_time,
                            kafka_partition, kafka_offset) AS rn
  FROM s
), p AS (
  SELECT customer_id, CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(amount_cents) AS spend
  FROM (SELECT DISTINCT * FROM purchases) x GROUP BY ALL
), d AS (
  SELECT u.*, distance <= 100 AS treated, coalesce(p.spend, 0) AS spend,
         EXISTS (SELECT 1 FROM offer_redemptions r WHERE r.customer_id = u.customer_id AND r.offer = u.offer
                   AND CAST(r.redeemed_at AT TIME ZONE 'UTC' AS DATE) = u.day) AS redeemed
  FROM u LEFT JOIN p USING (customer_id, day) WHERE rn = 1
), t AS (
  SELECT d.*, (SELECT avg(c.spend) FROM d c
               WHERE NOT c.treated AND c.segment = d.segment AND c.gender_code = d.gender_code AND c.n = d.n
                 AND floor(c.age / 10) = floor(d.age / 10)
                 AND floor(c.annual_income_k / 10) = floor(d.annual_income_k / 10)) AS control
  FROM d WHERE treated
)
SELECT segment, offer, count(*) AS treated, count(*) FILTER (WHERE redeemed) AS redeemed,
       count(control) AS matched, avg(spend) FILTER (WHERE control IS NOT NULL) AS treated_spend,
       avg(control) AS control_spend,
       avg(spend) FILTER (WHERE control IS NOT NULL) - avg(control) AS uplift
FROM t GROUP BY segment, offer
"""
