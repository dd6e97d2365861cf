-- top_merchant_share: the expected result as a DuckDB statement over the landed tables (registered as views).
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
), per AS (SELECT merchant_id, count(*) AS n FROM sco WHERE coupon_id IS NOT NULL GROUP BY merchant_id),
top AS (SELECT n FROM per ORDER BY n DESC LIMIT 20)
SELECT CAST((SELECT sum(n) FROM top) AS BIGINT) AS top_receipts,
       CAST((SELECT sum(n) FROM per) - (SELECT sum(n) FROM top) AS BIGINT) AS other_receipts,
       (SELECT sum(n) FROM top) / (SELECT sum(n) FROM per) AS top_share
