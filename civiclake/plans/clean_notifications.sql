-- Silver's cleaning rules alone over the bronze notification rows.
SELECT
  CASE WHEN regexp_full_match(coalesce(dt_notific, 'Ignorado'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(dt_notific, '%d/%m/%Y') AS DATE) END AS data_notificacao,
  CASE WHEN regexp_full_match(coalesce(nu_idade_n, 'Ignorado'), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(regexp_extract(nu_idade_n, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS idade,
  coalesce(cs_raca, 'Ignorado') AS raca_cor,
  id_mn_resi AS cidade_residencia,
  coalesce(local_ocor, 'Ignorado') AS local_ocorrencia,
  coalesce(out_vezes, 'Ignorado') AS aconteceu_outras_vezes,
  les_autop AS lesao_autoprovocada,
  viol_fisic AS violencia_fisica,
  viol_psico AS violencia_psicologica,
  viol_sexu AS violencia_sexual,
  coalesce(num_envolv, 'Ignorado') AS numero_envolvidos,
  coalesce(autor_sexo, 'Ignorado') AS sexo_autor,
  coalesce(orient_sex, 'Ignorado') AS orientacao_sexual,
  coalesce(ident_gen, 'Ignorado') AS identidade_genero
FROM notices
WHERE id_mn_resi IS NOT NULL
  AND les_autop IS NOT NULL AND les_autop <> 'Ignorado'
  AND viol_fisic IS NOT NULL AND viol_fisic <> 'Ignorado'
  AND viol_psico IS NOT NULL AND viol_psico <> 'Ignorado'
  AND viol_sexu IS NOT NULL AND viol_sexu <> 'Ignorado'
