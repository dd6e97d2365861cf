-- missing_value_cleaning: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH sco AS (
  SELECT row_id, user_id, merchant_id, coupon_id, NULLIF(trim(discount_spec), '') AS spec, distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv
  FROM scoring_log
)
SELECT row_id, user_id, merchant_id, coupon_id,
       CASE WHEN spec LIKE '%:%' THEN 1 ELSE 0 END AS is_off,
       COALESCE(CASE WHEN spec LIKE '%:%' THEN TRY_CAST(split_part(spec, ':', 1) AS INT) END, -1) AS min_spend,
       COALESCE(CASE WHEN spec LIKE '%:%' THEN TRY_CAST(split_part(spec, ':', 2) AS INT) END, 0) AS cut_money,
       CASE WHEN spec LIKE '%:%'
            THEN (CAST(split_part(spec, ':', 1) AS DOUBLE) - CAST(split_part(spec, ':', 2) AS DOUBLE))
                 / NULLIF(CAST(split_part(spec, ':', 1) AS DOUBLE), 0)
            ELSE TRY_CAST(spec AS DOUBLE) END AS discount_rate,
       COALESCE(distance, -1) AS distance, recv AS date_received
FROM sco
