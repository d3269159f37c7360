"""Reference SQL (DuckDB dialect) for the band model evaluation."""

_PAIRS = """(
SELECT u.spending_score AS actual, b.predicted_score AS predicted
FROM (SELECT DISTINCT customer_id, gender, age, annual_income_k, spending_score FROM shoppers) u
LEFT JOIN spend_bands b
  ON (b.age_min IS NULL OR u.age >= b.age_min) AND (b.age_max IS NULL OR u.age <= b.age_max)
 AND (b.income_min IS NULL OR u.annual_income_k >= b.income_min)
 AND (b.income_max IS NULL OR u.annual_income_k <= b.income_max)
WHERE u.age IS NOT NULL AND u.annual_income_k IS NOT NULL AND u.spending_score IS NOT NULL)"""

SPEND_BAND_ACCURACY_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE actual = predicted) AS matches,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM {_PAIRS} p
"""

SPEND_BAND_CONFUSION_SQL = f"""
WITH p AS {_PAIRS},
l AS (SELECT actual AS label FROM p UNION SELECT predicted FROM p)
SELECT a.label AS actual, b.label AS predicted,
       (SELECT count(*) FROM p WHERE p.actual = a.label AND p.predicted = b.label) AS cases
FROM l a CROSS JOIN l b WHERE a.label IS NOT NULL AND b.label IS NOT NULL
"""
