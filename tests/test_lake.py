"""A lake set up from nothing, contract spending and microregion rates (made-up portal feed and figures)."""

import datetime
import hashlib
import json
from decimal import Decimal

from civiclake import vocabulary as V
from civiclake.plans import datasets, geo, indicators, lake
from tests.test_landing import FETCH, MANIFEST, T0, _manifest

HEAD = ";".join(f.upper() for f in V.NOTICE_FIELDS)
CONTRACTS = b"NUMERO_CONTRATO;ORGAO;FORNECEDOR_DOC;OBJETO;VALOR;DATA_ASSINATURA\n1;A;1;x;5;01/02/2020\n1;A;1;x;5;01/02/2020\n2;A;1;x;bad;01/02/2020\n"


def test_new_lake_and_its_second_run(spark, scratch):
    urls = {
        "http://p/x/n.csv": f"{HEAD}\n01/02/2020\n\n02/02/2020\n".encode(),
        "http://p/y/n.csv": f"{HEAD}\n".encode(),  # lands under the same name, later in the list
        "http://p/c.csv": CONTRACTS,
        "http://p/other.csv": b"a;b\n1;2\n",
        "http://p/late.csv": None,
    }
    manifests = spark.createDataFrame([_manifest(1, 0, [{"url": u, "last_modified": "1"} for u in urls])], MANIFEST)
    reply = lambda u, body, day=0: (u, T0 + datetime.timedelta(days=day), 200 if body else 503, "text/csv", bytearray(body or b"busy"))
    fetches = [reply(u, b) for u, b in urls.items()]
    start = lambda replies: {r.path: tuple(r)[1:] for r in lake.start_lake(spark, f"{scratch}/lake", manifests, spark.createDataFrame(replies, FETCH)).collect()}
    row = lambda url, *counts: (url, "1", hashlib.md5(urls[url]).hexdigest(), *counts)
    want = {"d/n.csv": row("http://p/y/n.csv", 0, None), "d/c.csv": row("http://p/c.csv", None, 2), "d/other.csv": row("http://p/other.csv", None, None)}
    assert start(fetches) == want
    assert [r.url for r in spark.table("failed_downloads").collect()] == ["http://p/late.csv"]
    assert spark.table("landing_state").count() == 4 and spark.table("contracts").count() == 1
    assert spark.table("contracts_quarantine").first().reason == "bad_amount"

    urls["http://p/late.csv"] = f"{HEAD}\n03/02/2020\n".encode()
    again = start([*fetches, reply("http://p/late.csv", urls["http://p/late.csv"], 1)])
    assert again == want | {"d/late.csv": row("http://p/late.csv", 1, None)}
    assert spark.table("failed_downloads").isEmpty() and spark.table("bronze_notifications").count() == 1


def test_spending_by_agency(spark):
    day = datetime.date(2020, 1, 1)
    rows = [
        ("1", " Saúde", "9", "5.00"), ("2", "SAUDE", "9", "1.00"), ("3", "saude", "10", "6.00"), ("4", "Saude", None, "12.00"),
        ("5", "Obras", None, "1.00"), ("6", "Nada", "1", "0.00"), ("7", None, "1", "3.00"),
    ]
    table = spark.createDataFrame([(n, a, s, Decimal(v), day) for n, a, s, v in rows], "numero_contrato string, orgao string, fornecedor_doc string, valor decimal(18,2), data_assinatura date")
    found = {r.agency.lower(): tuple(r)[1:] for r in datasets.spending_by_agency(table).collect()}
    assert found == {
        "saude": (2020, 4, Decimal("24.00"), 2, "10", 0.25), "obras": (2020, 1, Decimal("1.00"), 0, None, None), "nada": (2020, 1, Decimal("0.00"), 1, "1", None)
    }


def test_microregions_count_silent_members(spark):
    town = lambda i, region, name="R": {"id": i, "microrregiao": {"id": region, "nome": name}}
    body = json.dumps([town(1, 5, "First"), "odd", None, town(2, 5), town(1, 6), {"id": 3}, town(4, 6, "Other"), town(9, 7)])
    lists = spark.createDataFrame([(V.HOME_STATE, 200, body), ("XX", 200, "[]")], "state_code string, status int, body string")
    people = spark.createDataFrame([(1, 2020, 100), (2, 2020, 300), (1, 2021, 0), (4, 2020, 50), (8, 2020, 7)], "city_ibge_code long, year int, estimated_population long")
    silver = spark.createDataFrame([(1, datetime.date(2020, 5, 1))] * 2 + [(4, datetime.date(2021, 5, 1)), (1, datetime.date(2021, 5, 1))], "cod_ibge_cidade long, data_notificacao date")
    rates = lambda lists: {tuple(r) for r in indicators.rates_by_microregion(geo.microregion_members(lists), people, silver).collect()}
    assert rates(lists) == {(5, 2020, "First", 2, 400, 2, 1, 500.0), (5, 2021, "First", 1, 0, 1, 0, None), (6, 2020, "Other", 1, 50, 0, 1, 0.0)}
    assert rates(lists.replace(200, 503, "status")) == set()
