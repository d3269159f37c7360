"""Reference SQL (DuckDB dialect) stating what the offer jobs return."""

from footfall.plans.sightings_sql import DECODE_SIGHTINGS_SQL



def scored_sightings_sql(condition: str) -> str:
    """Sightings that meet a condition, scored with the published band and centre tables."""
    return f"""
WITH n AS (
  SELECT *, CASE WHEN gender = 'Male' THEN 0 ELSE 1 END AS gender_code
  FROM ({DECODE_SIGHTINGS_SQL}) s WHERE {condition}
), b AS (
  SELECT n.*, sb.predicted_score AS spending_score
  FROM n LEFT JOIN spend_bands sb
    ON (sb.age_min IS NULL OR n.age >= sb.age_min) AND (sb.age_max IS NULL OR n.age <= sb.age_max)
   AND (sb.income_min IS NULL OR n.annual_income_k >= sb.income_min)
   AND (sb.income_max IS NULL OR n.annual_income_k <= sb.income_max)
), d AS (
  SELECT b.*, c.segment AS seg,
         row_number() OVER (PARTITION BY b.kafka_partition, b.kafka_offset ORDER BY
           (b.gender_code - c.gender_code) * (b.gender_code - c.gender_code)
           + (b.age - c.age) * (b.age - c.age)
           + (b.annual_income_k - c.annual_income_k) * (b.annual_income_k - c.annual_income_k)
           + (b.spending_score - c.spending_score) * (b.spending_score - c.spending_score),
           c.segment) AS rn
  FROM b CROSS JOIN segment_centres c
)
SELECT kafka_partition, kafka_offset, customer_id, gender_code, age, annual_income_k, distance,
       event_time, sensor_id, spending_score, seg AS segment,
       CASE seg WHEN 0 THEN 'offer1' WHEN 1 THEN 'offer2' WHEN 2 THEN 'offer3'
                WHEN 3 THEN 'offer4' WHEN 4 THEN 'offer5' ELSE 'offer6' END AS offer
FROM d WHERE rn = 1
"""


NEARBY_OFFERS_SQL = scored_sightings_sql("distance <= 100")
