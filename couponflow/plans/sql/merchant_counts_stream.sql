-- merchant_counts_stream: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH off AS (
  SELECT row_id, user_id, merchant_id, coupon_id,
         NULLIF(trim(discount_spec), '') AS spec,
         distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM offline_log
)
SELECT merchant_id, count(*) FILTER (WHERE used IS NOT NULL) AS purchases,
       count(*) FILTER (WHERE coupon_id IS NOT NULL AND used IS NOT NULL) AS redeemed,
       count(*) FILTER (WHERE coupon_id IS NOT NULL) AS received
FROM off GROUP BY merchant_id
