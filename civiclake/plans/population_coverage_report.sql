-- Per state and year 2011-2023: cities, cities with a population, first-row-NULL and duplicated cities.
WITH p AS (SELECT *, CAST(year AS INTEGER) AS y FROM city_population),
cities AS (SELECT state_code, count(DISTINCT city_ibge_code) AS cities FROM p GROUP BY state_code),
cy AS (
  SELECT state_code, city_ibge_code, y, count(*) AS n,
         arg_min_null(estimated_population, ord) AS first_pop,
         bool_or(estimated_population IS NOT NULL) AS any_pop
  FROM p WHERE city_ibge_code IS NOT NULL GROUP BY ALL
),
sy AS (
  SELECT state_code, y,
         sum(CASE WHEN any_pop THEN 1 ELSE 0 END) AS with_population,
         sum(CASE WHEN first_pop IS NULL AND any_pop THEN 1 ELSE 0 END) AS first_row_null,
         sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS duplicated
  FROM cy GROUP BY ALL
)
SELECT c.state_code, CAST(g.y AS INTEGER) AS year, CAST(c.cities AS BIGINT) AS cities,
       CAST(coalesce(sy.with_population, 0) AS BIGINT) AS with_population,
       CAST(coalesce(sy.first_row_null, 0) AS BIGINT) AS first_row_null,
       CAST(coalesce(sy.duplicated, 0) AS BIGINT) AS duplicated
FROM cities c CROSS JOIN range(2011, 2024) g(y)
LEFT JOIN sy ON sy.state_code = c.state_code AND sy.y = g.y
