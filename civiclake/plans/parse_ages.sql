-- Lenient integer parse of every distinct age text.
SELECT nu_idade_n,
       CASE WHEN regexp_full_match(nu_idade_n, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
            THEN TRY_CAST(regexp_extract(nu_idade_n, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS idade
FROM (SELECT DISTINCT nu_idade_n FROM notices WHERE nu_idade_n IS NOT NULL)
