-- Strict dd/MM/yyyy parse of every distinct notification date text.
SELECT dt_notific,
       CASE WHEN regexp_full_match(dt_notific, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(dt_notific, '%d/%m/%Y') AS DATE) END AS data_notificacao
FROM (SELECT DISTINCT dt_notific FROM notices WHERE dt_notific IS NOT NULL)
