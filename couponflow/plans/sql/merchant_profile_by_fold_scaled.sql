-- merchant_profile_by_fold_scaled: the expected result as a DuckDB statement over the landed tables (registered as views).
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
), folds AS (
  SELECT 'train' AS fold, DATE '2016-01-01' AS a, DATE '2016-04-13' AS b
  UNION ALL SELECT 'validation', DATE '2016-02-01', DATE '2016-05-14'
  UNION ALL SELECT 'scoring', DATE '2016-03-15', DATE '2016-06-30'
), tagged AS (
  SELECT f.fold, r.* FROM rated r JOIN folds f
    ON r.used BETWEEN f.a AND f.b OR (r.used IS NULL AND r.recv BETWEEN f.a AND f.b)
), agg AS (
SELECT fold, merchant_id,
       NULLIF(count(*) FILTER (WHERE is_buy), 0) AS total_sales,
       count(*) FILTER (WHERE is_red) AS sales_use_coupon,
       count(*) FILTER (WHERE is_rec) AS total_coupon,
       min(CASE WHEN is_red THEN distance END) AS merchant_min_distance,
       max(CASE WHEN is_red THEN distance END) AS merchant_max_distance,
       avg(CASE WHEN is_red THEN distance END) AS merchant_mean_distance,
       median(CASE WHEN is_red THEN distance END) AS merchant_median_distance
  FROM tagged GROUP BY fold, merchant_id
), profile AS (
SELECT *, sales_use_coupon / NULLIF(total_coupon, 0) AS merchant_coupon_transfer_rate,
       sales_use_coupon / NULLIF(total_sales, 0) AS coupon_rate
FROM agg
), filled AS (
  SELECT fold, merchant_id,
         CASE WHEN count(DISTINCT total_sales) OVER f > 1 THEN coalesce(total_sales, avg(total_sales) OVER f) END AS total_sales,
         CASE WHEN count(DISTINCT sales_use_coupon) OVER f > 1 THEN coalesce(sales_use_coupon, avg(sales_use_coupon) OVER f) END AS sales_use_coupon,
         CASE WHEN count(DISTINCT total_coupon) OVER f > 1 THEN coalesce(total_coupon, avg(total_coupon) OVER f) END AS total_coupon,
         CASE WHEN count(DISTINCT merchant_min_distance) OVER f > 1 THEN coalesce(merchant_min_distance, avg(merchant_min_distance) OVER f) END AS merchant_min_distance,
         CASE WHEN count(DISTINCT merchant_max_distance) OVER f > 1 THEN coalesce(merchant_max_distance, avg(merchant_max_distance) OVER f) END AS merchant_max_distance,
         CASE WHEN count(DISTINCT merchant_mean_distance) OVER f > 1 THEN coalesce(merchant_mean_distance, avg(merchant_mean_distance) OVER f) END AS merchant_mean_distance,
         CASE WHEN count(DISTINCT merchant_median_distance) OVER f > 1 THEN coalesce(merchant_median_distance, avg(merchant_median_distance) OVER f) END AS merchant_median_distance,
         CASE WHEN count(DISTINCT merchant_coupon_transfer_rate) OVER f > 1 THEN coalesce(merchant_coupon_transfer_rate, avg(merchant_coupon_transfer_rate) OVER f) END AS merchant_coupon_transfer_rate,
         CASE WHEN count(DISTINCT coupon_rate) OVER f > 1 THEN coalesce(coupon_rate, avg(coupon_rate) OVER f) END AS coupon_rate
  FROM profile WINDOW f AS (PARTITION BY fold)
)
SELECT fold, merchant_id,
       (total_sales - avg(total_sales) OVER f) / stddev_pop(total_sales) OVER f AS total_sales,
       (sales_use_coupon - avg(sales_use_coupon) OVER f) / stddev_pop(sales_use_coupon) OVER f AS sales_use_coupon,
       (total_coupon - avg(total_coupon) OVER f) / stddev_pop(total_coupon) OVER f AS total_coupon,
       (merchant_min_distance - avg(merchant_min_distance) OVER f) / stddev_pop(merchant_min_distance) OVER f AS merchant_min_distance,
       (merchant_max_distance - avg(merchant_max_distance) OVER f) / stddev_pop(merchant_max_distance) OVER f AS merchant_max_distance,
       (merchant_mean_distance - avg(merchant_mean_distance) OVER f) / stddev_pop(merchant_mean_distance) OVER f AS merchant_mean_distance,
       (merchant_median_distance - avg(merchant_median_distance) OVER f) / stddev_pop(merchant_median_distance) OVER f AS merchant_median_distance,
       (merchant_coupon_transfer_rate - avg(merchant_coupon_transfer_rate) OVER f) / stddev_pop(merchant_coupon_transfer_rate) OVER f AS merchant_coupon_transfer_rate,
       (coupon_rate - avg(coupon_rate) OVER f) / stddev_pop(coupon_rate) OVER f AS coupon_rate
FROM filled WINDOW f AS (PARTITION BY fold)
