-- discount_kind_share: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH sco AS (
  SELECT row_id, user_id, merchant_id, coupon_id, NULLIF(trim(discount_spec), '') AS spec, distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv
  FROM scoring_log
), srated AS (
  SELECT *,
         CASE WHEN spec LIKE '%:%'
              THEN (CAST(split_part(spec, ':', 1) AS DOUBLE) - CAST(split_part(spec, ':', 2) AS DOUBLE))
                   / NULLIF(CAST(split_part(spec, ':', 1) AS DOUBLE), 0)
              ELSE TRY_CAST(spec AS DOUBLE) END AS rate
  FROM sco
)
SELECT CASE WHEN spec LIKE '%:%' THEN 1 ELSE 0 END AS is_off, count(*) AS rows,
       count(*) / (SELECT count(*) FROM sco WHERE spec IS NOT NULL) AS share
FROM sco WHERE spec IS NOT NULL GROUP BY 1
