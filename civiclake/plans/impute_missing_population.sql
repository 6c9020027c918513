-- Yearly population per code from its first to last known year, gaps linearly interpolated.
WITH known AS (
  SELECT city_ibge_code, CAST(year AS INTEGER) AS year, arg_min(estimated_population, ord) AS pop
  FROM city_population
  WHERE city_ibge_code IS NOT NULL AND estimated_population IS NOT NULL
  GROUP BY ALL
), span AS (
  SELECT city_ibge_code, min(year) AS lo, max(year) AS hi FROM known GROUP BY ALL
), years AS (
  SELECT s.city_ibge_code, CAST(g.y AS INTEGER) AS year FROM span s, range(s.lo, s.hi + 1) g(y)
), filled AS (
  SELECT y.city_ibge_code, y.year, k.pop,
    (SELECT max(k2.year) FROM known k2 WHERE k2.city_ibge_code = y.city_ibge_code AND k2.year <= y.year) AS py,
    (SELECT min(k3.year) FROM known k3 WHERE k3.city_ibge_code = y.city_ibge_code AND k3.year >= y.year) AS ny
  FROM years y LEFT JOIN known k ON k.city_ibge_code = y.city_ibge_code AND k.year = y.year
)
SELECT f.city_ibge_code, f.year,
  CASE WHEN f.pop IS NOT NULL THEN f.pop
       ELSE CAST(round((CAST(a.pop AS DECIMAL(38, 6)) * (f.ny - f.year) + CAST(b.pop AS DECIMAL(38, 6)) * (f.year - f.py)) / (f.ny - f.py), 0) AS BIGINT)
  END AS estimated_population,
  f.pop IS NULL AS imputed
FROM filled f
JOIN known a ON a.city_ibge_code = f.city_ibge_code AND a.year = f.py
JOIN known b ON b.city_ibge_code = f.city_ibge_code AND b.year = f.ny
