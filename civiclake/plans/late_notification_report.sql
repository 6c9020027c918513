-- Reporting delay per notification year and delay bucket, with the lower median lag.
WITH r AS (
  SELECT CAST(year(d) AS INTEGER) AS notification_year,
         CAST(date_diff('day', d, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
  FROM (SELECT CASE WHEN regexp_full_match(dt_notific, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime(dt_notific, '%d/%m/%Y') AS DATE) END AS d, loaded_at
        FROM notices)
  WHERE d IS NOT NULL
), b AS (
  SELECT *, CASE WHEN lag_days < 0 THEN '<0' WHEN lag_days <= 30 THEN '0-30' WHEN lag_days <= 365 THEN '31-365'
                 WHEN lag_days <= 1095 THEN '366-1095' ELSE '1096+' END AS lag_bucket
  FROM r
)
SELECT notification_year, lag_bucket, count(*) AS rows,
       CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days
FROM b GROUP BY notification_year, lag_bucket
