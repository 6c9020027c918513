"""Published pages and releases, and corrections, against plain computations over the smallest tables."""

import glob
import io
import os
from collections import Counter, defaultdict

import pyarrow.csv
import pytest
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.operators.materialize import materialize
from civiclake.plans import catalog, corrections, publish
from plans import rows_moved


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def gold(spark, base):
    return catalog.build_gold_notifications(spark, base)


def test_pages_do_not_depend_on_the_order_of_rows(spark, gold, scratch):
    rows = sorted(map(tuple, gold.select(*V.GOLD_COLUMNS).collect()), key=lambda r: (-r[0].toordinal(), r[1:]))
    for table in (gold, gold.orderBy(F.rand(1))):
        pages = publish.numbered_pages(table, 1000).orderBy("position").collect()
        assert [tuple(p)[2:] for p in pages] == rows and [p.position for p in pages] == [*range(1, len(rows) + 1)]
        assert all(p.page == (p.position - 1) // 1000 + 1 for p in pages)
    written = publish.write_pages(publish.numbered_pages(gold, 1000), f"{scratch}/pages").count()
    files = glob.glob(f"{scratch}/pages/*")
    assert sorted(map(os.path.basename, files)) == sorted(f"{i + 1}.csv" for i in range(written)) and written == -(-len(rows) // 1000)
    with open(f"{scratch}/pages/2.csv", encoding="utf-8") as file:
        assert [line.split(",")[0] for line in file][1:] == [str(i) for i in range(1001, 2001)]


def test_pages_are_whole_whatever_the_order_they_are_read_in(spark, scratch):
    """Made-up rows with quotes, line breaks and missing values, read in no order and with gaps between neighbours."""
    text = F.element_at(F.array(F.lit('a "b"'), F.lit("c\nd,"), F.lit(None), F.lit("")), (F.col("id") % 4 + 1).cast("int"))
    rows = spark.range(1, 2351).select(((F.col("id") - 1) / 1000).cast("long").alias("page"), F.col("id").alias("position"), text.alias("text"), F.lit(None).cast("date").alias("day"))
    for name, table in {"sorted": rows, "mixed": rows.orderBy(F.rand(1)), "none": rows.where("page > 9")}.items():
        assert publish.write_pages(table, f"{scratch}/{name}").count() == (0 if name == "none" else 3)
    for page in range(3):
        plain = io.BytesIO()
        pyarrow.csv.write_csv(rows.where(F.col("page") == page).drop("page").toArrow().sort_by("position"), plain)
        for name in ("sorted", "mixed"):
            with open(f"{scratch}/{name}/{page}.csv", "rb") as file:
                assert file.read() == plain.getvalue()


def test_pages_are_moved_in_pieces_and_gold_is_computed_once(spark, gold, scratch, monkeypatch):
    computed, moved = spark.sparkContext.accumulator(0), []

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    pages = materialize(publish.numbered_pages(gold.mapInArrow(counted, gold.schema), 1000))
    assert computed.value == pages.count()
    monkeypatch.setattr(publish, "write_files", lambda files, folder: moved.append(rows_moved(files)))
    publish.write_pages(pages, f"{scratch}/unused")
    assert 0 < moved[0] < pages.count() / 100


def test_release_equals_the_stepwise_rule(spark, gold, base):
    left, want = gold.collect(), Counter()
    month, city, rest = lambda r: r.data_notificacao.strftime("%Y-%m"), lambda r: r.cod_ibge_cidade, lambda r: (r.faixa_etaria, r.raca_cor)
    year, nowhere = lambda r: r.data_notificacao.strftime("%Y"), lambda r: None
    for period, place in [(month, city), (year, city), (year, nowhere)]:
        groups = defaultdict(list)
        for r in left:
            groups[period(r), place(r), *rest(r)].append(r)
        want.update((*k, *(r[c] for c in publish.RELEASED[2:])) for k, rows in groups.items() if len(rows) >= 5 for r in rows)
        left = [r for rows in groups.values() if len(rows) < 5 for r in rows]
    found = catalog.release_anonymous_notifications(spark, base)
    assert Counter(map(tuple, found.collect())) == want
    report = {r.level: r["rows"] for r in spark.table("release_report").collect()}
    assert report.get(None, 0) == len(left) and sum(report.values()) == gold.count()
    with pytest.raises(ValueError):
        publish.check_release(found.limit(3))


def test_republished_records_keep_one_file(spark, base):
    notices = spark.read.parquet(f"{base}/notices.parquet")
    rows, last = notices.collect(), {}
    for r in rows:
        last[r[:16]] = max(last.get(r[:16], (r.loaded_at, r.src_file)), (r.loaded_at, r.src_file))
    kept = corrections.without_republished(notices)
    assert Counter(map(tuple, kept.collect())) == Counter(tuple(r) for r in rows if last[r[:16]][1] == r.src_file)
    assert corrections.without_republished(kept).count() == kept.count() < len(rows)


def test_namesakes_in_other_states(spark):
    """Made-up cities: one name in two states, one only elsewhere, and spellings that name a state."""
    population = spark.createDataFrame(
        [(1, "Rio", "2020", 350, 9, "SP"), (2, "Rio", "2020", 310, 5, "MG"), (3, "Rio", "2020", 311, 6, "MG"), (4, "Sul", "2020", 351, 7, "SP")],
        "ord bigint, city string, year string, city_ibge_code bigint, estimated_population bigint, state_code string",
    )
    spellings = ["RIO", "Rio - sp ", "Rio - MG", "Sul", "Rio"]
    matches = spark.createDataFrame([(s, s[:3].lower()) for s in spellings], "id_mn_resi string, match string")
    matches = matches.withColumn("match", F.upper("match")) if population_key(spark) == "RIO" else matches
    row = {c: "x" for c in V.SILVER_COLUMNS}
    silver = spark.createDataFrame([(s, 2020 + (i == 4)) for i, s in enumerate(spellings)], "cidade string, y int").select(
        *(F.lit(v).alias(c) for c, v in row.items() if c not in ("data_notificacao", "cidade_residencia", "cod_ibge_cidade", "populacao_estimada")),
        F.make_date("y", F.lit(1), F.lit(1)).alias("data_notificacao"), F.col("cidade").alias("cidade_residencia"),
        F.lit(350).cast("bigint").alias("cod_ibge_cidade"), F.lit(9).cast("bigint").alias("populacao_estimada"),
    )
    found = corrections.with_home_state_cities(silver, corrections.home_state_cities(matches, population)).collect()
    assert {r.cidade_residencia: (r.cod_ibge_cidade, r.populacao_estimada, r.reassigned) for r in found} == {
        "RIO": (310, 5, True), "Rio - sp ": (350, 9, False), "Rio - MG": (310, 5, True), "Sul": (350, 9, False), "Rio": (350, 9, False)
    }


def population_key(spark):
    from civiclake.functions.text import normalize_name

    return spark.range(1).select(normalize_name(F.lit("Rio"))).first()[0]


def test_home_state_correction_keeps_every_row(spark, base):
    assert catalog.assign_home_state_cities(spark, base).count() == catalog.build_silver_notifications(spark, base).count()
