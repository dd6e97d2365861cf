-- receipt_frequency: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH onl AS (
  SELECT row_id, user_id, merchant_id, action,
         NULLIF(trim(coupon_id), '') AS coupon_id,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM online_log
), per AS (SELECT user_id, count(coupon_id) AS c FROM onl GROUP BY user_id),
b AS (SELECT '0' AS bucket UNION ALL SELECT '1' UNION ALL SELECT '2' UNION ALL SELECT '3+')
SELECT b.bucket, count(per.user_id) AS users FROM b LEFT JOIN per
  ON b.bucket = CASE WHEN per.c >= 3 THEN '3+' ELSE CAST(per.c AS VARCHAR) END
GROUP BY b.bucket
