-- online_user_counts: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH onl AS (
  SELECT row_id, user_id, merchant_id, action,
         NULLIF(trim(coupon_id), '') AS coupon_id,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM online_log
), hist AS (
  SELECT * FROM onl
  WHERE used BETWEEN DATE '2016-01-01' AND DATE '2016-04-13'
     OR (used IS NULL AND recv BETWEEN DATE '2016-01-01' AND DATE '2016-04-13')
)
SELECT user_id, NULLIF(count(*) FILTER (WHERE used IS NOT NULL), 0) AS buy_online,
       NULLIF(count(*) FILTER (WHERE coupon_id IS NOT NULL AND used IS NOT NULL), 0) AS ps_online,
       NULLIF(count(*) FILTER (WHERE coupon_id IS NOT NULL), 0) AS received_online
FROM hist GROUP BY user_id
