"""Reference SQL (DuckDB dialect) stating what the segment jobs return."""


def label_profiles_sql(profiles: str) -> str:
    """Profiles of a table with the nearest published centre."""
    return f"""
WITH u AS (SELECT DISTINCT customer_id, gender, age, annual_income_k, spending_score FROM {profiles} t),
p AS (SELECT *, CAST(CASE WHEN gender = 'Male' THEN 0 WHEN gender = 'Female' THEN 1 END AS INTEGER)
                AS gender_code FROM u),
d AS (SELECT p.*, c.segment AS seg,
             row_number() OVER (PARTITION BY p.customer_id ORDER BY
               (p.gender_code - c.gender_code) * (p.gender_code - c.gender_code)
               + (p.age - c.age) * (p.age - c.age)
               + (p.annual_income_k - c.annual_income_k) * (p.annual_income_k - c.annual_income_k)
               + (p.spending_score - c.spending_score) * (p.spending_score - c.spending_score),
               c.segment) AS rn
      FROM p CROSS JOIN segment_centres c)
SELECT customer_id, gender, gender_code, age, annual_income_k, spending_score,
       CASE WHEN gender_code IS NULL OR age IS NULL OR annual_income_k IS NULL
                 OR spending_score IS NULL THEN NULL ELSE seg END AS segment
FROM d WHERE rn = 1
"""


LABEL_PROFILES_SQL = label_profiles_sql("shoppers")

_L = f"(SELECT * FROM ({LABEL_PROFILES_SQL}) l WHERE segment IS NOT NULL)"

SEGMENT_SIZES_SQL = f"SELECT segment, count(*) AS customers FROM {_L} l GROUP BY segment"

DISTINCT_SEGMENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY segment) AS INTEGER) AS position, segment
FROM (SELECT DISTINCT segment FROM {_L} l) s
"""

FILTER_SEGMENT_SQL = f"SELECT * FROM ({LABEL_PROFILES_SQL}) l WHERE segment = 0"

HEAD_PER_SEGMENT_SQL = f"""
SELECT segment, rank, customer_id, gender_code, age, annual_income_k, spending_score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY customer_id) AS INTEGER) AS rank
      FROM {_L} l) r WHERE rank <= 5
"""

SEGMENT_MEANS_SQL = f"""
SELECT segment, avg(gender_code) AS gender_code, avg(age) AS age,
       avg(annual_income_k) AS annual_income_k, avg(spending_score) AS spending_score,
       count(*) AS customers
FROM {_L} l GROUP BY segment
"""

SEGMENT_PROFILE_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       min(age) AS min_age, max(age) AS max_age, min(annual_income_k) AS min_income,
       max(annual_income_k) AS max_income, min(spending_score) AS min_score,
       max(spending_score) AS max_score, avg(gender_code) AS female_share,
       CASE segment WHEN 0 THEN 'offer1' WHEN 1 THEN 'offer2' WHEN 2 THEN 'offer3'
                    WHEN 3 THEN 'offer4' WHEN 4 THEN 'offer5' ELSE 'offer6' END AS offer
FROM {_L} l GROUP BY segment
"""
