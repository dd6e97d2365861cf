-- grouped_auc: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH off AS (
  SELECT user_id, coupon_id,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv,
         CASE WHEN regexp_full_match(trim(date_used), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_used), '%Y%m%d') AS DATE) END AS used
  FROM offline_log
), rec AS (
  SELECT user_id, coupon_id, CAST(strftime(recv, '%Y%m%d') AS INT) AS date_received,
         max(CASE WHEN used - recv <= 15 THEN 1 ELSE 0 END) AS label
  FROM off WHERE coupon_id IS NOT NULL AND recv BETWEEN DATE '2016-05-15' AND DATE '2016-06-15'
  GROUP BY 1, 2, 3
), keyed AS (
  SELECT s.*, count(*) OVER (PARTITION BY s.user_id, s.coupon_id, s.date_received) AS n FROM submissions s
), valid AS (
  SELECT k.coupon_id, k.score, r.label FROM keyed k
  JOIN rec r USING (user_id, coupon_id, date_received)
  WHERE k.score IS NOT NULL AND k.n = 1
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY coupon_id ORDER BY score)
            + (count(*) OVER (PARTITION BY coupon_id, score) - 1) / 2.0 AS midrank
  FROM valid
), per AS (
  SELECT coupon_id, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
         sum(CASE WHEN label = 1 THEN midrank ELSE 0 END) AS rsum
  FROM ranked GROUP BY coupon_id
)
SELECT coupon_id, positives, negatives,
       (rsum - positives * (positives + 1) / 2.0) / (positives * negatives) AS auc
FROM per WHERE positives > 0 AND negatives > 0
