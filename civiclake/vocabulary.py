"""Names, labels and code lists of the notification dataset.

Everything that is specific to the source files and to the reporting categories lives
here, so the operators stay generic.
"""

from __future__ import annotations

# The 16 data fields of a notification file, in file order (lower-cased header names).
NOTICE_FIELDS = [
    "dt_notific", "dt_nasc", "nu_idade_n", "cs_sexo", "cs_raca", "id_mn_resi",
    "local_ocor", "out_vezes", "les_autop", "viol_fisic", "viol_psico", "viol_sexu",
    "num_envolv", "autor_sexo", "orient_sex", "ident_gen",
]

# Placeholder the source uses for an unknown answer; silver also fills NULLs with it.
UNKNOWN = "Ignorado"

# Yes/no flags whose unknown answer disqualifies a notification.
VIOLENCE_FLAGS = ["les_autop", "viol_fisic", "viol_psico", "viol_sexu"]

# Fields silver drops: birth date and sex.
SILVER_DROPPED = ["dt_nasc", "cs_sexo"]

# Source field -> silver column, in silver order.
SILVER_NAMES = {
    "dt_notific": "data_notificacao",
    "nu_idade_n": "idade",
    "cs_raca": "raca_cor",
    "id_mn_resi": "cidade_residencia",
    "local_ocor": "local_ocorrencia",
    "out_vezes": "aconteceu_outras_vezes",
    "les_autop": "lesao_autoprovocada",
    "viol_fisic": "violencia_fisica",
    "viol_psico": "violencia_psicologica",
    "viol_sexu": "violencia_sexual",
    "num_envolv": "numero_envolvidos",
    "autor_sexo": "sexo_autor",
    "orient_sex": "orientacao_sexual",
    "ident_gen": "identidade_genero",
}

CLEAN_COLUMNS = list(SILVER_NAMES.values())

SILVER_COLUMNS = [
    "data_notificacao", "idade", "raca_cor", "cidade_residencia", "cod_ibge_cidade",
    "local_ocorrencia", "aconteceu_outras_vezes", "lesao_autoprovocada", "violencia_fisica",
    "violencia_psicologica", "violencia_sexual", "numero_envolvidos", "sexo_autor",
    "orientacao_sexual", "identidade_genero", "populacao_estimada",
]

GOLD_COLUMNS = [c for c in SILVER_COLUMNS if c != "idade"] + ["faixa_etaria"]

# Gold recodes. Comparisons are exact: case- and accent-sensitive, precomposed text.
PLACE_HOME = "Residencia"
PLACE_LABELS = ("Na residência", "Fora da residência")

# Closed age ranges and their labels; every other age falls in the last band.
AGE_BANDS = [
    (0, 14, "0 a 14 anos"),
    (15, 24, "15 a 24 anos"),
    (25, 29, "25 a 29 anos"),
    (30, 40, "30 a 40 anos"),
    (41, 50, "41 a 50 anos"),
    (51, 60, "51 a 60 anos"),
    (61, 70, "61 a 70 anos"),
]
AGE_BAND_OTHER = "71 anos ou mais"
AGE_BAND_LABELS = [label for _, _, label in AGE_BANDS] + [AGE_BAND_OTHER]

# Race/colour groups: listed values are recoded, others pass through.
RACE_GROUPS = {
    "Negras": ["Preta", "Parda"],
    "Não Negras": ["Branca", "Amarela", "Indígena"],
}

# Happened-before answers: listed values are recoded, others pass through.
REPEAT_LABELS = {"Sim": "Reincidente", "Não": "Primeira vez"}

# Yes answer of the violence flags, for counting types of violence.
YES = "Sim"

# Default approximate-match cutoff on the 0-100 name score.
MATCH_CUTOFF = 90.0

# Home state of the portal.
HOME_STATE = "MG"
