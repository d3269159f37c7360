"""Reference SQL (DuckDB dialect) for the reports built on the offer rows."""

from footfall.plans.offers_sql import NEARBY_OFFERS_SQL
from footfall.plans.sightings_sql import DECODE_SIGHTINGS_SQL

_O = f"({NEARBY_OFFERS_SQL})"

OFFER_REACH_SUMMARY_SQL = f"""
SELECT offer, count(*) AS offers, count(DISTINCT customer_id) AS customers,
       count(DISTINCT sensor_id) AS sensors, avg(distance) AS avg_distance,
       count(*) / sum(count(*)) OVER () AS share
FROM {_O} o GROUP BY offer
"""

_OI = f"""(SELECT o.*, d.ingest_time FROM {_O} o
          JOIN ({DECODE_SIGHTINGS_SQL}) d USING (kafka_partition, kafka_offset))"""

FIRST_OFFER_PER_CUSTOMER_DAY_SQL = f"""
SELECT customer_id, day, event_time, sensor_id, segment, offer, sightings FROM (
  SELECT customer_id, CAST(event_time AS DATE) AS day, event_time, sensor_id, segment, offer,
         row_number() OVER (PARTITION BY customer_id, CAST(event_time AS DATE)
                            ORDER BY event_time, ingest_time, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY customer_id, CAST(event_time AS DATE)) AS sightings
  FROM {_OI} o WHERE event_time IS NOT NULL) r
WHERE rn = 1
"""

OFFERS_PER_WINDOW_SQL = f"""
SELECT to_timestamp(floor(epoch_us(event_time) / 600000000) * 600) AS window_start, offer,
       count(*) AS offers, count(DISTINCT customer_id) AS customers
FROM {_O} o WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

DEDUP_OFFERS_SQL = f"""
SELECT kafka_partition, kafka_offset, customer_id, sensor_id, event_time, offer, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, sensor_id, event_time, distance, age,
                                            annual_income_k, gender_code
                               ORDER BY ingest_time, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY customer_id, sensor_id, event_time, distance, age,
                                     annual_income_k, gender_code) AS copies
  FROM {_OI} o) r
WHERE rn = 1
"""

EXPORT_OFFERS_BY_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, kafka_partition, kafka_offset, customer_id, segment, offer
FROM {_O} o
"""

READ_OFFERS_BACK_SQL = f"""
SELECT customer_id, gender_code, age, annual_income_k, distance, event_time, sensor_id,
       spending_score, segment, offer
FROM {_O} o
"""

OFFERS_BY_SENSOR_SQL = f"""
SELECT sensor_id, offer, count(*) AS offers, count(DISTINCT customer_id) AS customers
FROM {_O} o GROUP BY sensor_id, offer
"""
