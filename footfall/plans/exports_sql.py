"""Reference SQL (DuckDB dialect) for the export ingestion and merge jobs."""

_PARSED = r"""(
WITH c AS (
  SELECT file_name, line_no, exported_at, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM profile_export_lines
), f AS (
  SELECT *, regexp_extract_all(clean, '(^|,)((?:"[^"]*"|"[^"]*$|[^,"])*)', 2) AS fields FROM c
), t AS (
  SELECT *, clean = '' OR clean = 'CustomerID,Gender,Age,Annual Income (k$),Spending Score (1-100)' AS skip,
         len(fields) AS n,
         list_transform(fields, lambda x: regexp_replace(regexp_replace(x, '^"(.*)"$', '\1'),
                                                    '^[ \t]+|[ \t]+$', '', 'g')) AS fs
  FROM f
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(fs[1], '[+-]?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS customer_id,
    CASE WHEN fs[2] <> '' THEN fs[2] END AS gender,
    CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END AS annual_income_k,
    CASE WHEN regexp_full_match(fs[5], '[+-]?[0-9]+') THEN TRY_CAST(fs[5] AS INTEGER) END AS spending_score
  FROM t
)
SELECT *, CASE WHEN skip THEN NULL WHEN n <> 5 THEN 'field_count'
               WHEN customer_id IS NULL OR age IS NULL OR annual_income_k IS NULL
                    OR spending_score IS NULL THEN 'bad_integer' END AS reason
FROM v)"""

INGEST_PROFILE_EXPORTS_SQL = f"""
SELECT file_name, line_no, exported_at, customer_id, gender, age, annual_income_k, spending_score
FROM {_PARSED} p WHERE NOT skip AND reason IS NULL
"""

PROFILE_EXPORT_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM {_PARSED} p WHERE reason IS NOT NULL
"""

UPSERT_PROFILES_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY exported_at DESC, file_name DESC, line_no DESC) AS rn
    FROM ({INGEST_PROFILE_EXPORTS_SQL}) x) y WHERE rn = 1
), m AS (SELECT DISTINCT customer_id, gender, age, annual_income_k, spending_score FROM shoppers)
SELECT COALESCE(e.customer_id, m.customer_id) AS customer_id,
       CASE WHEN e.customer_id IS NOT NULL THEN e.gender ELSE m.gender END AS gender,
       CASE WHEN e.customer_id IS NOT NULL THEN e.age ELSE m.age END AS age,
       CASE WHEN e.customer_id IS NOT NULL THEN e.annual_income_k ELSE m.annual_income_k END
         AS annual_income_k,
       CASE WHEN e.customer_id IS NOT NULL THEN e.spending_score ELSE m.spending_score END
         AS spending_score,
       CASE WHEN e.customer_id IS NOT NULL THEN 'export' ELSE 'master' END AS source,
       e.exported_at AS updated_at
FROM e FULL OUTER JOIN m ON e.customer_id = m.customer_id
"""
