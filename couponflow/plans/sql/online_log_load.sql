-- online_log_load: the expected result as a DuckDB statement over the landed tables (registered as views).
SELECT row_id, user_id, merchant_id, action,
       NULLIF(trim(coupon_id), '') AS coupon_id, NULLIF(trim(discount_spec), '') AS discount_spec,
       CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
            THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS date_received,
       CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
            THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS date_used
FROM online_log
