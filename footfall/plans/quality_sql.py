"""Reference SQL (DuckDB dialect) for the silhouette jobs (all pairs, for checking)."""

from footfall.plans.segments_sql import LABEL_PROFILES_SQL


def _silhouette(distance: str, name: str) -> str:
    return f"""
WITH p AS (SELECT row_number() OVER () AS id, * FROM ({LABEL_PROFILES_SQL}) l
           WHERE segment IS NOT NULL),
n AS (SELECT segment, count(*) AS n FROM p GROUP BY segment),
pair AS (SELECT x.id, x.segment AS own, y.segment AS other,
                sum({distance}) AS s
         FROM p x JOIN p y ON x.id <> y.id GROUP BY x.id, x.segment, y.segment),
pt AS (SELECT p.id, n1.n AS own_n,
              (SELECT s FROM pair WHERE pair.id = p.id AND other = p.segment) / (n1.n - 1) AS a,
              (SELECT min(pair.s / n2.n) FROM pair JOIN n n2 ON n2.segment = pair.other
               WHERE pair.id = p.id AND other <> p.segment) AS b
       FROM p JOIN n n1 ON n1.segment = p.segment)
SELECT CASE WHEN (SELECT count(*) FROM n) >= 2 THEN
         avg(CASE WHEN own_n <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0
                  ELSE (b - a) / greatest(a, b) END) END AS {name},
       count(*) AS points
FROM pt
"""


_D2 = """((x.gender_code - y.gender_code) * (x.gender_code - y.gender_code)
          + (x.age - y.age) * (x.age - y.age)
          + (x.annual_income_k - y.annual_income_k) * (x.annual_income_k - y.annual_income_k)
          + (x.spending_score - y.spending_score) * (x.spending_score - y.spending_score))"""

SILHOUETTE_SQL = _silhouette(f"sqrt({_D2})", "silhouette")
SQUARED_SILHOUETTE_SQL = _silhouette(_D2, "squared_silhouette")
