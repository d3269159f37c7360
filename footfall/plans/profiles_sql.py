"""Reference SQL (DuckDB dialect) stating what the profile jobs return."""

#: The master with copies counted once.
_UNIQUE = "(SELECT DISTINCT customer_id, gender, age, annual_income_k, spending_score FROM shoppers)"

DEDUPE_SHOPPERS_SQL = """
SELECT customer_id, any_value(gender) AS gender, any_value(age) AS age,
       any_value(annual_income_k) AS annual_income_k, any_value(spending_score) AS spending_score,
       count(*) AS copies
FROM shoppers GROUP BY customer_id
"""

DUPLICATE_PROFILES_SQL = """
SELECT customer_id, count(*) AS copies FROM shoppers GROUP BY customer_id HAVING count(*) >= 2
"""

PROFILE_QUALITY_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE gender IS NULL) AS g, count(*) FILTER (WHERE age IS NULL) AS a,
         count(*) FILTER (WHERE annual_income_k IS NULL) AS i,
         count(*) FILTER (WHERE spending_score IS NULL) AS s FROM shoppers)
SELECT position, column_name, null_count, greatest(g, a, i, s) > 0 AS needs_cleaning
FROM c, (SELECT 1 AS position, 'gender' AS column_name, g AS null_count FROM c
         UNION ALL SELECT 2, 'age', a FROM c
         UNION ALL SELECT 3, 'annual_income_k', i FROM c
         UNION ALL SELECT 4, 'spending_score', s FROM c) t
"""

SCORE_FREQUENCY_SQL = f"""
SELECT spending_score, count(*) AS customers FROM {_UNIQUE} u
WHERE spending_score IS NOT NULL GROUP BY spending_score
"""

GENDER_FREQUENCY_SQL = f"""
SELECT gender, count(*) AS customers FROM {_UNIQUE} u WHERE gender IS NOT NULL GROUP BY gender
"""

RANKED_SCORE_FREQUENCY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customers DESC, spending_score) AS INTEGER) AS rank,
       spending_score, customers
FROM ({SCORE_FREQUENCY_SQL}) f
"""

SCORES_FIRST_SEEN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_customer_id) AS INTEGER) AS position,
       spending_score, first_customer_id
FROM (SELECT spending_score, min(customer_id) AS first_customer_id FROM {_UNIQUE} u
      WHERE spending_score IS NOT NULL GROUP BY spending_score) f
"""

FIRST_PROFILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, customer_id, gender,
       age, annual_income_k, spending_score
FROM {_UNIQUE} u ORDER BY customer_id LIMIT 5
"""

SCORE_CLASS_SIZES_SQL = f"""
SELECT customers AS class_size, count(*) AS scores FROM ({SCORE_FREQUENCY_SQL}) f GROUP BY customers
"""

CONFLICTING_FEATURE_GROUPS_SQL = f"""
SELECT gender, age, annual_income_k, count(*) AS customers,
       count(DISTINCT spending_score) AS distinct_scores, min(spending_score) AS min_score,
       max(spending_score) AS max_score
FROM {_UNIQUE} u
WHERE gender IS NOT NULL AND age IS NOT NULL AND annual_income_k IS NOT NULL
  AND spending_score IS NOT NULL
GROUP BY gender, age, annual_income_k HAVING count(DISTINCT spending_score) >= 2
"""

_CODE = "CAST(CASE WHEN gender = 'Male' THEN 0 WHEN gender = 'Female' THEN 1 END AS INTEGER)"

ENCODE_GENDER_STRICT_SQL = f"""
SELECT customer_id, gender, {_CODE} AS gender_code FROM {_UNIQUE} u
"""

SEGMENT_FEATURES_SQL = f"""
SELECT customer_id, {_CODE} AS gender_code, age, annual_income_k, spending_score FROM {_UNIQUE} u
WHERE {_CODE} IS NOT NULL AND age IS NOT NULL AND annual_income_k IS NOT NULL
  AND spending_score IS NOT NULL
"""

SPEND_FEATURES_SQL = f"""
SELECT customer_id, gender_code, age, annual_income_k, spending_score AS label
FROM ({SEGMENT_FEATURES_SQL}) f
"""

PROJECT_SIGHTING_SQL = f"""
SELECT customer_id, gender, age, annual_income_k FROM {_UNIQUE} u
WHERE age IS NOT NULL AND annual_income_k IS NOT NULL
"""
