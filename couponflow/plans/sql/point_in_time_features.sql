-- point_in_time_features: the expected result as a DuckDB statement over the landed tables (registered as views).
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
  SELECT 'offline' AS log, row_id, user_id, merchant_id, coupon_id, recv FROM off WHERE coupon_id IS NOT NULL AND recv IS NOT NULL
  UNION ALL SELECT 'scoring', row_id, user_id, merchant_id, coupon_id, recv FROM sco WHERE coupon_id IS NOT NULL AND recv IS NOT NULL
), users AS (
  SELECT r.log, r.row_id,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv) AS received,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv AND o.used < r.recv) AS redeemed,
         count(*) FILTER (WHERE o.used < r.recv) AS bought
  FROM receipts r LEFT JOIN off o ON o.user_id = r.user_id GROUP BY r.log, r.row_id
), merchants AS (
  SELECT r.log, r.row_id,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv) AS received,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv AND o.used < r.recv) AS redeemed,
         count(*) FILTER (WHERE o.used < r.recv) AS bought
  FROM receipts r LEFT JOIN off o ON o.merchant_id = r.merchant_id GROUP BY r.log, r.row_id
), coupons AS (
  SELECT r.log, r.row_id,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv) AS received,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv AND o.used < r.recv) AS redeemed,
         count(*) FILTER (WHERE o.used < r.recv) AS bought
  FROM receipts r LEFT JOIN off o ON o.coupon_id = r.coupon_id GROUP BY r.log, r.row_id
), pairs AS (
  SELECT r.log, r.row_id,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv) AS received,
         count(*) FILTER (WHERE o.coupon_id IS NOT NULL AND o.recv < r.recv AND o.used < r.recv) AS redeemed,
         count(*) FILTER (WHERE o.used < r.recv) AS bought
  FROM receipts r LEFT JOIN off o ON o.user_id = r.user_id AND o.merchant_id = r.merchant_id GROUP BY r.log, r.row_id
)
SELECT r.log, r.row_id, r.user_id, r.merchant_id, r.coupon_id, r.recv AS date_received,
       users.received AS user_received,
       users.redeemed AS user_redeemed,
       users.bought AS user_bought,
       users.redeemed / NULLIF(users.received, 0) AS user_redeem_rate,
       merchants.received AS merchant_received,
       merchants.redeemed AS merchant_redeemed,
       merchants.bought AS merchant_bought,
       merchants.redeemed / NULLIF(merchants.received, 0) AS merchant_redeem_rate,
       coupons.received AS coupon_received,
       coupons.redeemed AS coupon_redeemed,
       coupons.redeemed / NULLIF(coupons.received, 0) AS coupon_redeem_rate,
       pairs.received AS pair_received,
       pairs.redeemed AS pair_redeemed,
       pairs.bought AS pair_bought,
       pairs.redeemed / NULLIF(pairs.received, 0) AS pair_redeem_rate
FROM receipts r
JOIN users USING (log, row_id) JOIN merchants USING (log, row_id) JOIN coupons USING (log, row_id) JOIN pairs USING (log, row_id)
