-- box_statistics: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH v AS (
  SELECT set_name, CAST(g.i AS INT) AS dim, coords[g.i] AS value
  FROM point_sets, generate_series(1, len(coords)) AS g(i)
  WHERE coords IS NOT NULL
), s AS (
  SELECT set_name, dim, count(*) AS points, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY set_name, dim
)
SELECT s.set_name, s.dim, s.points, s.q1, s.median, s.q3,
  min(v.value) FILTER (WHERE v.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
  max(v.value) FILTER (WHERE v.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.value < s.q1 - 1.5 * (s.q3 - s.q1) OR v.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
FROM s JOIN v ON s.set_name = v.set_name AND s.dim = v.dim
GROUP BY s.set_name, s.dim, s.points, s.q1, s.median, s.q3
