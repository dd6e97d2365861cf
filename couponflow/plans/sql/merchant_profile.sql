-- merchant_profile: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH off AS (
  SELECT row_id, user_id, merchant_id, coupon_id,
         NULLIF(trim(discount_spec), '') AS spec,
         distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM offline_log
), rated AS (
  SELECT *,
         CASE WHEN spec LIKE '%:%'
              THEN (CAST(split_part(spec, ':', 1) AS DOUBLE) - CAST(split_part(spec, ':', 2) AS DOUBLE))
                   / NULLIF(CAST(split_part(spec, ':', 1) AS DOUBLE), 0)
              ELSE TRY_CAST(spec AS DOUBLE) END AS rate,
         coupon_id IS NOT NULL AS is_rec,
         used IS NOT NULL AS is_buy,
         coupon_id IS NOT NULL AND used IS NOT NULL AS is_red,
         coupon_id IS NULL AND used IS NOT NULL AS is_plain
  FROM off
), hist AS (
  SELECT * FROM rated
  WHERE used BETWEEN DATE '2016-01-01' AND DATE '2016-04-13'
     OR (used IS NULL AND recv BETWEEN DATE '2016-01-01' AND DATE '2016-04-13')
), agg AS (
SELECT merchant_id,
       NULLIF(count(*) FILTER (WHERE is_buy), 0) AS total_sales,
       count(*) FILTER (WHERE is_red) AS sales_use_coupon,
       count(*) FILTER (WHERE is_rec) AS total_coupon,
       min(CASE WHEN is_red THEN distance END) AS merchant_min_distance,
       max(CASE WHEN is_red THEN distance END) AS merchant_max_distance,
       avg(CASE WHEN is_red THEN distance END) AS merchant_mean_distance,
       median(CASE WHEN is_red THEN distance END) AS merchant_median_distance
  FROM hist GROUP BY merchant_id
)
SELECT *, sales_use_coupon / NULLIF(total_coupon, 0) AS merchant_coupon_transfer_rate,
       sales_use_coupon / NULLIF(total_sales, 0) AS coupon_rate
FROM agg
