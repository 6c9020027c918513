-- Normalized population names standing for two or more city codes.
-- DuckDB's strip_accents stands in for the accent folding; both fold Latin letters.
WITH p AS (
  SELECT trim(lower(strip_accents(city)), E' \t\n\r\x0b\x0c') AS city_key, city_ibge_code, state_code, ord
  FROM city_population
)
SELECT city_key,
       list_sort(list(DISTINCT city_ibge_code) FILTER (WHERE city_ibge_code IS NOT NULL)) AS codes,
       list_sort(list(DISTINCT state_code)) AS states,
       arg_min_null(city_ibge_code, ord) AS first_code
FROM p GROUP BY city_key
HAVING count(DISTINCT city_ibge_code) >= 2
