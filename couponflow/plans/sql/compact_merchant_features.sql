-- compact_merchant_features: the expected result as a DuckDB statement over the landed tables (registered as views).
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
), filled AS (
  SELECT *, COALESCE(distance, (SELECT CAST(round_even(avg(distance), 0) AS INT) FROM offline_log)) AS dist_f
  FROM hist
)
SELECT merchant_id,
       NULLIF(count(*) FILTER (WHERE is_buy), 0) AS buy_num,
       NULLIF(count(DISTINCT CASE WHEN is_buy THEN user_id END), 0) AS user_num,
       NULLIF(count(*) FILTER (WHERE is_red), 0) AS ps_num,
       NULLIF(count(*) FILTER (WHERE is_rec), 0) AS ss_num,
       avg(CASE WHEN is_red THEN rate END) AS ps_discount_mean,
       min(CASE WHEN is_red THEN rate END) AS ps_discount_min,
       max(CASE WHEN is_red THEN rate END) AS ps_discount_max,
       CAST(round_even(avg(CASE WHEN is_red THEN dist_f END), 0) AS INT) AS ps_distance_mean,
       min(CASE WHEN is_red THEN dist_f END) AS ps_distance_min,
       max(CASE WHEN is_red THEN dist_f END) AS ps_distance_max
FROM filled GROUP BY merchant_id
