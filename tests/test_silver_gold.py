"""Silver and gold rules on hand-made rows (all names and numbers are made up for the test)."""

import datetime

from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.plans import notifications
from civiclake.plans.names import match_city_names
from plans import rows_moved

POPULATION = [
    (1, "Belo Horizonte", "2021", 1001, 2500000, "MG"),
    (2, "Belo Horizonte", "2020", 1001, 2490000, "MG"),
    (3, "Uberlândia", "2021", 1002, 700000, "MG"),
    (4, "Uberaba", "2021", 1003, 340000, "MG"),
    (5, "Ubá", "2021", 1004, 117000, "MG"),
    (6, "Betim", "2021", 1005, 450000, "MG"),
    (7, "Bom Jesus", "2021", 1006, 4000, "MG"),
    (8, "BOM JESUS", "2021", 2006, 25000, "PI"),
    (9, "Contagem", "2021", 1007, None, "MG"),
    (10, "Contagem", "2021", 1007, 670000, "MG"),
]
POP_SCHEMA = "ord bigint, city string, year string, city_ibge_code bigint, estimated_population bigint, state_code string"

BASE = dict(zip(V.NOTICE_FIELDS, [
    "15/03/2021", "01/01/1991", "30", "Feminino", "Parda", "Belo Horizonte", "Residencia", "Sim", "Não",
    "Sim", "Não", "Não", "Um", "Masculino", "Heterossexual", "Não se aplica",
]))
NOTICE_SCHEMA = ", ".join(f"{f} string" for f in V.NOTICE_FIELDS) + ", src_file string, loaded_at timestamp"


def row(tag, **changes):
    r = dict(BASE, **changes)
    return tuple(r[f] for f in V.NOTICE_FIELDS) + (tag, datetime.datetime(2021, 4, 1))


CASES = [
    ("base", {}, (1001, 2500000)),
    ("year2020", {"dt_notific": "15/03/2020"}, (1001, 2490000)),
    ("year2019", {"dt_notific": "15/03/2019"}, None),
    ("nodate", {"dt_notific": None}, None),
    ("baddate", {"dt_notific": "31/02/2021"}, None),
    ("shortdate", {"dt_notific": "1/2/2021"}, None),
    ("nocity", {"id_mn_resi": None}, None),
    ("spaces", {"id_mn_resi": "   "}, None),
    ("upper", {"id_mn_resi": "  UBERLANDIA  "}, (1002, 700000)),
    ("typo", {"id_mn_resi": "Uberlnadia"}, (1002, 700000)),
    ("swapped", {"id_mn_resi": "Horizonte Belo"}, (1001, 2500000)),
    ("betin", {"id_mn_resi": "Betin"}, None),
    ("ubatuba", {"id_mn_resi": "Ubatuba"}, (1004, 117000)),
    ("tie", {"id_mn_resi": "Betim ou Uberaba"}, (1003, 340000)),
    ("bomjesus", {"id_mn_resi": "Bom Jesus"}, (1006, 4000)),
    ("contagem", {"id_mn_resi": "Contagem"}, None),
    ("nobirth", {"dt_nasc": None}, (1001, 2500000)),
    ("noage", {"nu_idade_n": None}, None),
    ("noage_nobirth", {"nu_idade_n": None, "dt_nasc": None}, None),
    ("fraction", {"nu_idade_n": "23.9"}, (1001, 2500000)),
    ("flagnull", {"viol_fisic": None}, None),
    ("flagunknown", {"viol_sexu": "Ignorado"}, None),
    ("flaglower", {"viol_sexu": "ignorado"}, (1001, 2500000)),
    ("racenull", {"cs_raca": None}, (1001, 2500000)),
]


def _frames(spark):
    notices = spark.createDataFrame([row(tag, **ch) for tag, ch, _ in CASES] + [row("base")], NOTICE_SCHEMA)
    population = spark.createDataFrame(POPULATION, POP_SCHEMA)
    return notices, population


def test_silver_outcomes(spark):
    notices, population = _frames(spark)
    silver = notifications.build_silver(notices, population)
    assert silver.columns == V.SILVER_COLUMNS
    annotated = notifications.annotated_notices(notices, population).select(
        "src_file", "reason", "city_ibge_code", "estimated_population"
    ).collect()
    by_tag = {}
    for r in annotated:
        by_tag.setdefault(r.src_file, []).append(r)
    for tag, _, expected in CASES:
        rows = by_tag[tag]
        kept = [r for r in rows if r.reason is None]
        if expected is None:
            assert not kept, tag
        else:
            assert kept and (kept[0].city_ibge_code, kept[0].estimated_population) == expected, (tag, rows)
    # silver equals the kept annotated rows; the base row appears twice and both stay.
    n_kept = sum(1 for r in annotated if r.reason is None)
    assert silver.count() == n_kept
    assert silver.where(F.col("cod_ibge_cidade") == 1001).where(F.col("idade") == 30).count() >= 2
    fraction = silver.where(F.col("idade") == 23).count()
    assert fraction == 1
    upper = silver.where(F.col("cod_ibge_cidade") == 1002).select("cidade_residencia").collect()
    assert "  UBERLANDIA  " in {r.cidade_residencia for r in upper}


def test_silver_from_annotated_equals_silver(spark):
    notices, population = _frames(spark)
    direct = notifications.build_silver(notices, population)
    via = notifications.silver_from_annotated(notifications.annotated_notices(notices, population))
    assert via.columns == direct.columns
    assert sorted(map(tuple, via.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_rejected_rows_do_not_reach_the_joins_of_silver(spark):
    notices, population = _frames(spark)
    matches = match_city_names(notices, population).localCheckpoint()
    rejected = notices.where("src_file in ('nocity', 'flagnull', 'baddate', 'noage')")
    many = notices.union(rejected.crossJoin(spark.range(50)).drop("id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_moved(notifications.silver_from_annotated(notifications.annotated_notices(many, population, matches))) <= max(notices.count(), population.count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rejects_partition_the_rows(spark):
    notices, population = _frames(spark)
    kept = notifications.build_silver(notices, population).count()
    rejected = notifications.quarantine_rejected(notices, population)
    assert kept + rejected.count() == notices.count()
    reasons = dict(rejected.select("src_file", "reason").collect())
    assert reasons["nocity"] == "no_city"
    assert reasons["flagnull"] == "unknown_flag"
    assert reasons["baddate"] == "bad_date"
    assert reasons["noage"] == "bad_age"
    assert reasons["betin"] == "no_match"
    assert reasons["contagem"] == "no_population"
    assert reasons["year2019"] == "no_population"


def test_gold_recodes(spark):
    silver_schema = (
        "data_notificacao date, idade int, raca_cor string, cidade_residencia string, cod_ibge_cidade bigint, "
        "local_ocorrencia string, aconteceu_outras_vezes string, lesao_autoprovocada string, violencia_fisica string, "
        "violencia_psicologica string, violencia_sexual string, numero_envolvidos string, sexo_autor string, "
        "orientacao_sexual string, identidade_genero string, populacao_estimada bigint"
    )
    d = datetime.date(2021, 1, 1)

    def s(idade, raca, local, rep):
        return (d, idade, raca, "X", 1, local, rep, "Não", "Sim", "Não", "Não", "Um", "M", "H", "N", 10)

    rows = [
        s(0, "Preta", "Residencia", "Sim"), s(14, "Parda", "Residência", "Não"), s(15, "Branca", "Ignorado", "Nao"),
        s(24, "Amarela", None, "Ignorado"), s(25, "Indígena", "Residencia", None), s(29, "Indigena", "x", "Sim"),
        s(30, "Ignorado", "x", "Sim"), s(40, None, "x", "Sim"), s(41, "x", "x", "x"), s(50, "x", "x", "x"),
        s(51, "x", "x", "x"), s(60, "x", "x", "x"), s(61, "x", "x", "x"), s(70, "x", "x", "x"),
        s(71, "x", "x", "x"), s(-1, "x", "x", "x"),
    ]
    gold = notifications.gold_from_silver(spark.createDataFrame(rows, silver_schema))
    assert gold.columns == V.GOLD_COLUMNS
    got = gold.select("faixa_etaria", "raca_cor", "local_ocorrencia", "aconteceu_outras_vezes").collect()
    bands = [r.faixa_etaria for r in got]
    assert bands == [
        "0 a 14 anos", "0 a 14 anos", "15 a 24 anos", "15 a 24 anos", "25 a 29 anos", "25 a 29 anos",
        "30 a 40 anos", "30 a 40 anos", "41 a 50 anos", "41 a 50 anos", "51 a 60 anos", "51 a 60 anos",
        "61 a 70 anos", "61 a 70 anos", "71 anos ou mais", "71 anos ou mais",
    ]
    assert [r.raca_cor for r in got[:8]] == [
        "Negras", "Negras", "Não Negras", "Não Negras", "Não Negras", "Indigena", "Ignorado", None,
    ]
    assert [r.local_ocorrencia for r in got[:5]] == [
        "Na residência", "Fora da residência", "Fora da residência", "Fora da residência", "Na residência",
    ]
    assert [r.aconteceu_outras_vezes for r in got[:5]] == ["Reincidente", "Primeira vez", "Nao", "Ignorado", None]


def test_population_year_must_be_integer(spark):
    import pytest

    from civiclake.plans.population import population_dimension

    bad = spark.createDataFrame([(1, "A", "20x1", 1, 1, "MG")], POP_SCHEMA)
    with pytest.raises(Exception, match="20x1"):
        population_dimension(bad).collect()
