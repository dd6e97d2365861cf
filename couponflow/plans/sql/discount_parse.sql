-- discount_parse: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH s AS (
  SELECT lower(NULLIF(trim(discount_spec), '')) AS spec FROM offline_log
  UNION ALL SELECT lower(NULLIF(trim(discount_spec), '')) FROM scoring_log
)
SELECT spec AS discount_spec, CASE WHEN spec LIKE '%:%' THEN 1 ELSE 0 END AS is_off,
  CASE WHEN spec LIKE '%:%' THEN TRY_CAST(split_part(spec, ':', 1) AS INT) END AS threshold,
  CASE WHEN spec LIKE '%:%' THEN TRY_CAST(split_part(spec, ':', 2) AS INT) END AS saving,
  CASE WHEN spec LIKE '%:%'
       THEN (CAST(split_part(spec, ':', 1) AS DOUBLE) - CAST(split_part(spec, ':', 2) AS DOUBLE))
            / NULLIF(CAST(split_part(spec, ':', 1) AS DOUBLE), 0)
       ELSE TRY_CAST(spec AS DOUBLE) END AS discount_rate,
  count(*) AS rows
FROM s WHERE spec IS NOT NULL GROUP BY spec
