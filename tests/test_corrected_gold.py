"""Gold without its known errors, against a row-by-row reading of the rules."""

import datetime
import os
import re
from collections import Counter, defaultdict

from civiclake import vocabulary as V
from civiclake.functions.text import normalize_name_py
from civiclake.operators.materialize import materialize
from civiclake.plans import corrections, notifications
from civiclake.plans.names import match_city_names

def plain_cities(matches, population):
    """spelling -> (code, {year: population}), read row by row in the order of `ord`."""
    by_name, by_digits, years, states = defaultdict(list), {}, defaultdict(dict), set()
    for r in sorted(population, key=lambda r: r.ord):
        states.add(r.state_code)
        if r.city_ibge_code is not None:
            by_name[normalize_name_py(r.city)].append(r)
            by_digits.setdefault(str(r.city_ibge_code)[:-1], r)
            if r.estimated_population is not None:
                years[r.city_ibge_code].setdefault(int(r.year), r.estimated_population)
    out = {}
    for m in matches:
        text = m.id_mn_resi.strip()
        if re.fullmatch("[0-9]{6}", text):
            fits = [by_digits[text]] if text in by_digits else []
        else:
            fits = by_name.get(m.match, [])
            other = [s for s in states - {"MG"} if text.upper().endswith(f" - {s}")]
            fits = [r for r in fits if r.state_code in other] or [r for r in fits if r.state_code == "MG"] or fits
        if fits and years[fits[0].city_ibge_code]:
            out[m.id_mn_resi] = fits[0].city_ibge_code, years[fits[0].city_ibge_code]
    return out


def test_equal_to_a_row_by_row_reading(spark, data_dir):
    notices, population = (spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")) for t in ("notices", "city_population"))
    matches = materialize(match_city_names(notices, population))
    cities = plain_cities(matches.collect(), population.collect())
    cleaned = notifications.clean_notifications(corrections.with_known_labels(corrections.without_republished(notices)))
    want = Counter()
    for r in cleaned.where("data_notificacao is not null and idade is not null").collect():
        if r.cidade_residencia in cities:
            code, years = cities[r.cidade_residencia]
            year = min(years, key=lambda y: (abs(y - r.data_notificacao.year), y))
            want[r.data_notificacao, r.cidade_residencia, code, years[year]] += 1
    gold = corrections.corrected_gold(notices, matches, population)
    assert gold.columns == V.GOLD_COLUMNS and want
    assert want == Counter((r.data_notificacao, r.cidade_residencia, r.cod_ibge_cidade, r.populacao_estimada) for r in gold.collect())


def test_labels_codes_states_and_years(spark):
    people = [(1, "Água", "2020", 3500001, 10, "SP"), (2, "AGUA", "2020", 3100001, 20, "MG"), (3, "agua", "2018", 3100001, 30, "MG"), (4, "agua", "2020", 3500001, 11, "SP"), (5, "Só Aqui", "2020", 2900001, 50, "BA"), (6, "Vazia", "2020", 3100009, None, "MG")]
    population = spark.createDataFrame(people, "ord long, city string, year string, city_ibge_code long, estimated_population long, state_code string")
    base = dict.fromkeys(V.NOTICE_FIELDS, "Sim") | {"dt_notific": "05/05/2019", "nu_idade_n": "30", "cs_raca": "INDIGENA", "local_ocor": "residência", "out_vezes": "nao", "viol_sexu": "NÃO"}
    cities = {"agua": "agua", "Agua - sp ": "agua", "agua - BA": "agua", " 350000 ": None, "999999": None, "so aqui": "so aqui", "vazia": "vazia"}
    rows = [base | {"id_mn_resi": c} for c in cities] + [base | {"id_mn_resi": "agua", "les_autop": "IGNORADO"}, base | {"id_mn_resi": None}]
    rows = [r | {"src_file": f, "loaded_at": datetime.datetime(2020, 1, d)} for r in rows for f, d in (("a", 1), ("b", 2))]
    notices = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*V.NOTICE_FIELDS, "src_file"]) + ", loaded_at timestamp_ntz")
    matches = spark.createDataFrame([*cities.items()], "id_mn_resi string, match string")
    gold = corrections.corrected_gold(notices, matches, population).collect()
    assert sorted((r.cidade_residencia, r.cod_ibge_cidade, r.populacao_estimada) for r in gold) == [
        (" 350000 ", 3500001, 10), ("Agua - sp ", 3500001, 10), ("agua", 3100001, 30), ("agua - BA", 3100001, 30), ("so aqui", 2900001, 50)
    ]
    assert {(r.raca_cor, r.local_ocorrencia, r.aconteceu_outras_vezes, r.violencia_sexual) for r in gold} == {("Não Negras", "Na residência", "Primeira vez", "Não")}
