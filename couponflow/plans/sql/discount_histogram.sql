-- discount_histogram: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH sco AS (
  SELECT row_id, user_id, merchant_id, coupon_id, NULLIF(trim(discount_spec), '') AS spec, distance,
         CASE WHEN regexp_full_match(trim(date_received), '[0-9]{8}')
              THEN CAST(try_strptime(trim(date_received), '%Y%m%d') AS DATE) END AS recv
  FROM scoring_log
), srated AS (
  SELECT *,
         CASE WHEN spec LIKE '%:%'
              THEN (CAST(split_part(spec, ':', 1) AS DOUBLE) - CAST(split_part(spec, ':', 2) AS DOUBLE))
                   / NULLIF(CAST(split_part(spec, ':', 1) AS DOUBLE), 0)
              ELSE TRY_CAST(spec AS DOUBLE) END AS rate
  FROM sco
), vals AS (SELECT rate AS v FROM srated WHERE rate IS NOT NULL), st AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals
), bins AS (SELECT CAST(range AS INT) AS bin FROM range(1, 11)),
placed AS (
  SELECT 1 + (SELECT count(*) FROM range(1, 10) e WHERE st.lo + e.range * ((st.hi - st.lo) / 10) <= vals.v) AS bin
  FROM vals, st
)
SELECT bins.bin, st.lo + (bins.bin - 1) * ((st.hi - st.lo) / 10) AS lower,
       st.lo + bins.bin * ((st.hi - st.lo) / 10) AS upper,
       (SELECT count(*) FROM placed p WHERE p.bin = bins.bin) AS rows
FROM bins, st
