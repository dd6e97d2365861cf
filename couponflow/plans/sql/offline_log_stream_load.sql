-- offline_log_stream_load: the expected result as a DuckDB statement over the landed tables (registered as views).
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
SELECT row_id, user_id, merchant_id, coupon_id, spec AS discount_spec, distance,
       CASE WHEN spec LIKE '%:%' THEN 1 ELSE 0 END AS is_off,
       COALESCE(CASE WHEN spec LIKE '%:%' THEN TRY_CAST(split_part(spec, ':', 1) AS INT) END, 0) AS min_cost,
       CASE WHEN spec LIKE '%:%'
            THEN (CAST(split_part(spec, ':', 1) AS DOUBLE) - CAST(split_part(spec, ':', 2) AS DOUBLE))
                 / NULLIF(CAST(split_part(spec, ':', 1) AS DOUBLE), 0)
            ELSE TRY_CAST(spec AS DOUBLE) END AS discount_rate, recv AS date_received, used AS date_used
FROM off
