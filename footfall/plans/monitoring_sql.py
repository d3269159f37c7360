"""Reference SQL (DuckDB dialect) stating what the monitoring jobs return."""

from footfall.plans.sightings_sql import DECODE_SIGHTINGS_SQL, PARSED_MESSAGES_SQL

_D = f"({DECODE_SIGHTINGS_SQL})"

SIGHTINGS_WITHOUT_PROFILE_SQL = f"""
SELECT customer_id, count(*) AS sightings, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_D} d WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
"""

SIGHTING_PROFILE_MISMATCH_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, gender, age, annual_income_k FROM shoppers)
SELECT d.kafka_partition, d.kafka_offset, d.customer_id,
       d.age IS DISTINCT FROM p.age AS age_differs,
       d.annual_income_k IS DISTINCT FROM p.annual_income_k AS income_differs,
       d.gender IS DISTINCT FROM p.gender AS gender_differs,
       p.age AS profile_age, d.age AS sighting_age,
       p.annual_income_k AS profile_income, d.annual_income_k AS sighting_income,
       p.gender AS profile_gender, d.gender AS sighting_gender
FROM {_D} d JOIN p USING (customer_id)
WHERE d.age IS DISTINCT FROM p.age OR d.annual_income_k IS DISTINCT FROM p.annual_income_k
   OR d.gender IS DISTINCT FROM p.gender
"""

TOP_SIGHTED_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sightings DESC, customer_id) AS INTEGER) AS rank,
       customer_id, sightings
FROM (SELECT customer_id, count(*) AS sightings FROM {_D} d GROUP BY customer_id) c
ORDER BY sightings DESC, customer_id LIMIT 10
"""

_MESSAGES = f"""(SELECT kafka_partition, kafka_offset, ingest_time,
  CASE WHEN NOT is_object THEN 'not_json' WHEN missing THEN 'missing_field'
       WHEN customer_id IS NULL OR age IS NULL OR annual_income_k IS NULL OR distance IS NULL
       THEN 'bad_number' END AS reason
  FROM ({PARSED_MESSAGES_SQL}) p)"""

REJECT_RATE_HOURLY_SQL = f"""
SELECT date_trunc('hour', ingest_time) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       count(reason) / count(*) AS reject_share
FROM {_MESSAGES} m GROUP BY 1
"""

ARRIVALS_PER_INTERVAL_SQL = """
SELECT to_timestamp(floor(epoch_us(ingest_time) / 30000000) * 30) AS interval_start,
       count(*) AS records, 'Records in this batch B1: ' || count(*) AS line
FROM (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time FROM sighting_log) m
GROUP BY 1
"""

LATE_SIGHTINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, customer_id, sensor_id, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM {_D} d
WHERE event_time IS NOT NULL AND (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 > 300
"""

SENSOR_TRAFFIC_STATS_SQL = f"""
WITH r AS (SELECT sensor_id, distance, customer_id,
                  row_number() OVER (PARTITION BY sensor_id ORDER BY distance) AS pos,
                  count(*) OVER (PARTITION BY sensor_id) AS n
           FROM {_D} d)
SELECT sensor_id, count(*) AS sightings, count(*) FILTER (WHERE distance <= 100) AS nearby,
       count(*) FILTER (WHERE distance <= 100) / count(*) AS nearby_share,
       count(DISTINCT customer_id) AS customers,
       CAST(max(CASE WHEN pos = CAST(ceil(n / 2) AS BIGINT) THEN distance END) AS INTEGER)
         AS median_distance
FROM r GROUP BY sensor_id
"""

DAILY_NEARBY_SHARE_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS sightings,
       count(*) FILTER (WHERE distance <= 100) AS nearby,
       count(*) FILTER (WHERE distance <= 100) / count(*) AS nearby_share
FROM {_D} d WHERE event_time IS NOT NULL GROUP BY 1
"""

CUSTOMER_VISIT_SESSIONS_SQL = f"""
WITH s AS (SELECT customer_id, event_time, sensor_id, distance,
                  CASE WHEN lag(event_time) OVER w IS NULL
                         OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                       THEN 1 ELSE 0 END AS new_visit
           FROM {_D} d WHERE event_time IS NOT NULL
           WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY customer_id ORDER BY event_time
                                     ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT customer_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS sightings, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (WHERE distance <= 100) AS nearby
FROM v GROUP BY customer_id, visit
"""

HOURLY_FOOTFALL_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS sightings,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE distance <= 100) AS nearby,
       count(*) FILTER (WHERE distance <= 100) / count(*) AS nearby_share
FROM {_D} d WHERE event_time IS NOT NULL GROUP BY 1
"""

#: Each sighting in the zone of the sensor's latest installation before it.
LOCATED_SIGHTINGS_SQL = f"""
SELECT d.*, (SELECT arg_max(l.zone, l.installed_at) FROM sensor_locations l
             WHERE l.sensor_id = d.sensor_id AND l.installed_at <= d.event_time) AS zone
FROM ({DECODE_SIGHTINGS_SQL}) d WHERE event_time IS NOT NULL
"""

ZONE_FOOTFALL_SQL = f"""
SELECT zone, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sightings,
       count(*) FILTER (WHERE distance <= 100) AS nearby,
       count(DISTINCT customer_id) AS customers, count(DISTINCT sensor_id) AS sensors
FROM ({LOCATED_SIGHTINGS_SQL}) z GROUP BY ALL
"""
