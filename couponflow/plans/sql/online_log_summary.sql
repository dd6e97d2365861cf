-- online_log_summary: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH onl AS (
  SELECT row_id, user_id, merchant_id, action,
         NULLIF(trim(coupon_id), '') AS coupon_id,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM online_log
)
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT merchant_id) AS merchants,
  count(coupon_id) AS coupons, count(DISTINCT coupon_id) AS coupon_kinds,
  count(*) FILTER (WHERE action = 0) AS clicks, count(*) FILTER (WHERE action = 1) AS purchases,
  count(*) FILTER (WHERE action = 2) AS receipts,
  count(recv) AS received, min(recv) AS first_received, max(recv) AS last_received
FROM onl
