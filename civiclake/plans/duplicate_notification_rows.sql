-- Records (16 data fields, NULL equal to NULL) occurring two or more times.
SELECT dt_notific, dt_nasc, nu_idade_n, cs_sexo, cs_raca, id_mn_resi, local_ocor, out_vezes,
       les_autop, viol_fisic, viol_psico, viol_sexu, num_envolv, autor_sexo, orient_sex, ident_gen,
       count(*) AS copies, count(DISTINCT src_file) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM notices
GROUP BY ALL
HAVING count(*) >= 2
