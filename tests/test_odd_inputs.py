"""Made-up inputs that real feeds bring: broken lines, odd manifest entries, unusual JSON."""

import datetime as dt

from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.functions.jsonfields import json_number_or_decimal_text
from civiclake.functions.parse import parse_int_lenient
from civiclake.functions.text import fold_accents
from civiclake.plans import citycodes, geo, matcher, portal
from civiclake.sources.landed_csv import load_bronze_notifications


def test_broken_lines_keep_their_columns(spark):
    header = ";".join(f.upper() for f in V.NOTICE_FIELDS)
    lines = ["01/01/2020;a", "", '01/01/2020;a;"b;c;d', '1;"x;y";2', '"";' + '"' * 20_001 + ";z"]
    raw = spark.createDataFrame([("d", "f.csv", bytearray("\r\n".join([header, *lines]).encode()))], "dataset string, file_name string, content binary")
    bronze = load_bronze_notifications(raw)
    assert "Window" not in bronze._jdf.queryExecution().executedPlan().toString()
    rows = {r.line_no: tuple(r)[:4] for r in bronze.collect()}
    assert rows == {
        1: ("01/01/2020", "a", None, None),
        2: ("01/01/2020", "a", "b;c;d", None),
        3: ("1", "x;y", "2", None),
        4: (None, ";z", None, None),
    }


def test_an_odd_manifest_entry_leaves_its_neighbours(spark):
    body = '{"result": {"resources": [{"url": "u", "last_modified": null}, "odd", null, 5, {"url": null}, {"url": "v", "last_modified": "s"}]}}'
    fetch = spark.createDataFrame([(1, "d", dt.datetime(2024, 1, 1), 200, body)], "fetch_id long, dataset string, fetched_at timestamp, status int, body string")
    assert [(r.pos, r.url, r.last_modified) for r in portal.explode_manifest_resources(fetch).collect()] == [(0, "u", None), (5, "v", "s")]


def test_a_url_of_two_datasets_has_one_state_row(spark):
    state = spark.createDataFrame([("a", "old", "1")], "dataset string, url string, last_modified string")
    receipts = spark.createDataFrame([("b", "u", "2", True), ("a", "u", "3", True), ("a", "w", "3", False)], "dataset string, url string, last_modified string, landed boolean")
    assert sorted(map(tuple, portal.upsert_landing_state(state, receipts).collect())) == [("a", "old", "1", False), ("a", "u", "3", True)]


def test_unusual_json_from_the_geographic_api(spark):
    lists = spark.createDataFrame([("MG", 200, '\n [{"id": "31"}, {"id": 32}]')], "state_code string, status int, body string")
    assert sorted(r[0] for r in geo.requested_municipalities(lists).collect()) == [31, 32]
    texts = spark.createDataFrame([('{"x": "Infinity"}',), ('{"x": "1,5"}',), ('{"x": " 1"}',), ('{"x": "-1.5"}',), ('{"x": 2e1}',)], "j string")
    assert [r[0] for r in texts.select(json_number_or_decimal_text(F.col("j"), "x")).collect()] == [None, None, None, -1.5, 20.0]


def test_blanks_and_strokes(spark):
    row = spark.createDataFrame([(" 23 ", "Øster Łódź")], "age string, city string")
    assert tuple(row.select(parse_int_lenient(F.col("age")), fold_accents(F.col("city"))).first()) == (23, "Oster Lodz")


def test_misspelled_cities_find_candidates(spark):
    names = ["campo ipe", "belo horizonte", "campo sereno", "ouro preto", "monte claro", "belo campo"]
    keys = spark.createDataFrame([("acmpo ipe",), ("belo horizomte",), ("ouor preto",)], "city_key string")
    pairs = {tuple(r) for r in matcher.candidate_pairs(keys, spark.createDataFrame([(n,) for n in names], "choice string")).collect()}
    assert {("acmpo ipe", "campo ipe"), ("belo horizomte", "belo horizonte"), ("ouor preto", "ouro preto")} <= pairs


def test_city_codes_are_named_and_counted(spark):
    blank = dict.fromkeys(V.NOTICE_FIELDS)
    usual = {f: "Não" for f in V.NOTICE_FIELDS} | {"dt_notific": "01/02/2020", "nu_idade_n": "30"}
    rows = [usual | {"id_mn_resi": c} for c in (" 310620 ", "310620", "999999", "Belo")] + [blank | {"id_mn_resi": "310620"}]
    notices = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in V.NOTICE_FIELDS))
    people = [(2, "Second", "2020", 3106200, 5, "MG"), (1, "First", "2019", 3106200, 7, "MG")]
    population = spark.createDataFrame(people, "ord long, city string, year string, city_ibge_code long, estimated_population long, state_code string")
    found = {r.city_code: tuple(r)[1:] for r in citycodes.resolve_city_codes(notices, population).collect()}
    assert found == {"310620": (3106200, "First", "MG", 3, 2), "999999": (None, None, None, 1, 0)}


def test_odd_elements_of_a_municipality_list_leave_their_neighbours(spark):
    from civiclake.plans.geo import requested_municipalities

    lists = spark.createDataFrame([("MG", 200, '[{"id": 31}, "odd", null, 5, {"nome": "x"}, {"id": 32}]')], "state_code string, status int, body string")
    assert [r.municipality_id for r in requested_municipalities(lists).collect()] == [31, 32]


def test_one_carriage_return_ends_a_line(spark):
    from civiclake.sources.landed_csv import lines_of

    rows = spark.createDataFrame([("a\r\nb\r\r\n\r\r\nc",)], "text string").select(lines_of(F.col("text")).alias("lines"))
    assert rows.first().lines == ["a", "b\r", "\r", "c"]
