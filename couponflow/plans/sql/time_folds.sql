-- time_folds: the expected result as a DuckDB statement over the landed tables (registered as views).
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
), w AS (
  SELECT 'train' AS fold, DATE '2016-01-01' AS ha, DATE '2016-04-13' AS hb, DATE '2016-04-14' AS la, DATE '2016-05-14' AS lb
  UNION ALL SELECT 'validation', DATE '2016-02-01', DATE '2016-05-14', DATE '2016-05-15', DATE '2016-06-15'
  UNION ALL SELECT 'scoring', DATE '2016-03-15', DATE '2016-06-30', NULL, NULL
)
SELECT o.row_id, w.fold, 'history' AS role FROM off o JOIN w
  ON o.used BETWEEN w.ha AND w.hb OR (o.used IS NULL AND o.recv BETWEEN w.ha AND w.hb)
UNION ALL
SELECT o.row_id, w.fold, 'label' AS role FROM off o JOIN w
  ON o.coupon_id IS NOT NULL AND o.recv BETWEEN w.la AND w.lb
