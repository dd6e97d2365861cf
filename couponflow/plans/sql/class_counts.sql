-- class_counts: the expected result as a DuckDB statement over the landed tables (registered as views).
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
)
SELECT count(*) FILTER (WHERE coupon_id IS NOT NULL AND used IS NOT NULL) AS redeemed,
  count(*) FILTER (WHERE coupon_id IS NULL AND used IS NOT NULL) AS plain,
  count(*) FILTER (WHERE coupon_id IS NOT NULL AND used IS NULL) AS unredeemed,
  count(*) FILTER (WHERE coupon_id IS NULL AND used IS NULL) AS neither
FROM off
