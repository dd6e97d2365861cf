-- unused_coupon_purchases: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH off AS (
  SELECT row_id, user_id, merchant_id, coupon_id,
         NULLIF(trim(discount_spec), '') AS spec,
         distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM offline_log
), waiting AS (
  SELECT r.row_id, r.merchant_id, min(p.used - r.recv) AS days
  FROM off r LEFT JOIN off p
    ON p.coupon_id IS NULL AND p.user_id = r.user_id AND p.merchant_id = r.merchant_id AND p.used - r.recv BETWEEN 0 AND 15
  WHERE r.coupon_id IS NOT NULL AND r.recv IS NOT NULL AND r.used IS NULL
  GROUP BY r.row_id, r.merchant_id
)
SELECT merchant_id, count(*) AS unused, count(days) AS bought_anyway,
       count(days) / count(*) AS bought_anyway_share, avg(days) AS mean_days
FROM waiting GROUP BY merchant_id
