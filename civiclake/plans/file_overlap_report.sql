-- Pairs of source files sharing records (16 data fields, NULL equal to NULL).
WITH r AS (SELECT DISTINCT src_file, dt_notific, dt_nasc, nu_idade_n, cs_sexo, cs_raca, id_mn_resi, local_ocor, out_vezes, les_autop, viol_fisic, viol_psico, viol_sexu, num_envolv, autor_sexo, orient_sex, ident_gen FROM notices)
SELECT a.src_file AS file_a, b.src_file AS file_b, count(*) AS shared_records
FROM r a JOIN r b
  ON a.src_file < b.src_file
  AND a.dt_notific IS NOT DISTINCT FROM b.dt_notific
  AND a.dt_nasc IS NOT DISTINCT FROM b.dt_nasc
  AND a.nu_idade_n IS NOT DISTINCT FROM b.nu_idade_n
  AND a.cs_sexo IS NOT DISTINCT FROM b.cs_sexo
  AND a.cs_raca IS NOT DISTINCT FROM b.cs_raca
  AND a.id_mn_resi IS NOT DISTINCT FROM b.id_mn_resi
  AND a.local_ocor IS NOT DISTINCT FROM b.local_ocor
  AND a.out_vezes IS NOT DISTINCT FROM b.out_vezes
  AND a.les_autop IS NOT DISTINCT FROM b.les_autop
  AND a.viol_fisic IS NOT DISTINCT FROM b.viol_fisic
  AND a.viol_psico IS NOT DISTINCT FROM b.viol_psico
  AND a.viol_sexu IS NOT DISTINCT FROM b.viol_sexu
  AND a.num_envolv IS NOT DISTINCT FROM b.num_envolv
  AND a.autor_sexo IS NOT DISTINCT FROM b.autor_sexo
  AND a.orient_sex IS NOT DISTINCT FROM b.orient_sex
  AND a.ident_gen IS NOT DISTINCT FROM b.ident_gen
GROUP BY a.src_file, b.src_file
