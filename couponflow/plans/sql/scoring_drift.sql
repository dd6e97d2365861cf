-- scoring_drift: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH off AS (
  SELECT row_id, user_id, merchant_id, coupon_id,
         NULLIF(trim(discount_spec), '') AS spec,
         distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM offline_log
), sco AS (
  SELECT row_id, user_id, merchant_id, coupon_id, NULLIF(trim(discount_spec), '') AS spec, distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv
  FROM scoring_log
), receipts AS (
  SELECT user_id, merchant_id, coupon_id, spec, distance, dayofweek(recv) AS weekday, true AS old FROM off
  WHERE coupon_id IS NOT NULL AND recv BETWEEN DATE '2016-04-14' AND DATE '2016-06-15'
  UNION ALL SELECT user_id, merchant_id, coupon_id, spec, distance, dayofweek(recv), false FROM sco
), long AS (
  SELECT 'user_id' AS feature, CAST(user_id AS VARCHAR) AS v, old FROM receipts
  UNION ALL SELECT 'merchant_id' AS feature, CAST(merchant_id AS VARCHAR) AS v, old FROM receipts
  UNION ALL SELECT 'coupon_id' AS feature, CAST(coupon_id AS VARCHAR) AS v, old FROM receipts
  UNION ALL SELECT 'discount_spec' AS feature, CAST(spec AS VARCHAR) AS v, old FROM receipts
  UNION ALL SELECT 'distance' AS feature, CAST(distance AS VARCHAR) AS v, old FROM receipts
  UNION ALL SELECT 'weekday' AS feature, CAST(weekday AS VARCHAR) AS v, old FROM receipts
), shares AS (
  SELECT feature, v, count(*) FILTER (WHERE old) AS n_old, count(*) FILTER (WHERE NOT old) AS n_new,
         count(*) FILTER (WHERE old) / (SELECT count(*) FROM receipts WHERE old) AS p,
         count(*) FILTER (WHERE NOT old) / (SELECT count(*) FROM receipts WHERE NOT old) AS q
  FROM long GROUP BY feature, v
)
SELECT feature, sum(abs(p - q)) / 2 AS shift, count(*) FILTER (WHERE n_old = 0) AS new_values,
       coalesce(sum(q) FILTER (WHERE n_old = 0), 0) AS new_share
FROM shares GROUP BY feature
