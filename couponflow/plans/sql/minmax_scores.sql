-- minmax_scores: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH b AS (SELECT min(score) AS lo, max(score) AS hi FROM submissions)
SELECT s.user_id, s.coupon_id, s.date_received, s.score,
       CASE WHEN s.score IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (s.score - b.lo) / (b.hi - b.lo) END AS scaled
FROM submissions s, b
