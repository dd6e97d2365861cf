-- nearest_centroid: the expected result as a DuckDB statement over the landed tables (registered as views).
WITH ks AS (
  SELECT * FROM (VALUES ('s1', 3), ('s2', 5), ('s3', 2), ('s4', 3), ('s5', 2)) t(set_name, k)
), pts AS (
  SELECT p.point_id, p.set_name, p.coords FROM point_sets p JOIN ks USING (set_name) WHERE p.coords IS NOT NULL
), start AS (
  SELECT set_name, CAST(rn - 1 AS INT) AS cluster, coords AS centroid FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.set_name ORDER BY p.point_id) AS rn, ks.k
    FROM pts p JOIN ks USING (set_name)) WHERE rn <= k
), d AS (
  SELECT p.point_id, p.set_name, p.coords, s.cluster,
         sqrt(list_sum(list_transform(list_zip(p.coords, s.centroid), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS dist
  FROM pts p JOIN start s USING (set_name)
), lab AS (
  SELECT point_id, set_name, coords, arg_min(cluster, [dist, cluster]) AS cluster FROM d
  GROUP BY point_id, set_name, coords
), dims AS (
  SELECT l.set_name, l.cluster, g.i, avg(l.coords[g.i]) AS m, count(*) AS n
  FROM lab l, generate_series(1, len(l.coords)) AS g(i) GROUP BY l.set_name, l.cluster, g.i
), means AS (
  SELECT set_name, cluster, list(m ORDER BY i) AS centroid, max(n) AS n FROM dims GROUP BY set_name, cluster
)
SELECT s.set_name, s.cluster, COALESCE(m.n, 0) AS points, COALESCE(m.centroid, s.centroid) AS centroid
FROM start s LEFT JOIN means m USING (set_name, cluster)
