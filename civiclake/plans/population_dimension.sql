-- Population per (normalized city, integer year): values of the lowest-ord row, and row count.
-- DuckDB's strip_accents stands in for the accent folding; both fold Latin letters.
WITH p AS (
  SELECT trim(lower(strip_accents(city)), E' \t\n\r\x0b\x0c') AS city_key, CAST(year AS INTEGER) AS year,
         ord, city_ibge_code, estimated_population
  FROM city_population
)
SELECT city_key, year,
       arg_min_null(city_ibge_code, ord) AS city_ibge_code,
       arg_min_null(estimated_population, ord) AS estimated_population,
       min(ord) AS ord, count(*) AS group_rows
FROM p GROUP BY city_key, year
