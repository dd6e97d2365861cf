-- null_rates: the expected result as a DuckDB statement over the landed tables (registered as views).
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
), m AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE o.row_id IS NULL) AS row_id,
    count(*) FILTER (WHERE o.user_id IS NULL) AS user_id,
    count(*) FILTER (WHERE o.merchant_id IS NULL) AS merchant_id,
    count(*) FILTER (WHERE o.coupon_id IS NULL) AS coupon_id,
    count(*) FILTER (WHERE o.spec IS NULL) AS discount_spec,
    count(*) FILTER (WHERE o.distance IS NULL) AS distance,
    count(*) FILTER (WHERE o.recv IS NULL) AS date_received,
    count(*) FILTER (WHERE o.used IS NULL) AS date_used
  FROM off o
)
SELECT column_name, missing, missing / NULLIF(n, 0) AS share FROM (
  UNPIVOT m ON row_id, user_id, merchant_id, coupon_id, discount_spec, distance, date_received, date_used
  INTO NAME column_name VALUE missing
)
