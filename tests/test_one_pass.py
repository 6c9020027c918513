"""Jobs on all notifications store small tables only and read their rows as seldom as they can."""

from pyspark.ml.feature import StringIndexer

from civiclake import vocabulary as V
from civiclake.operators.materialize import materialize
from civiclake.plans import catalog, dataset_tables, models
from civiclake.streaming import silver

PEOPLE = "ord long, city string, year string, city_ibge_code long, estimated_population long, state_code string"
MATCHES = "id_mn_resi string, match string"


def made_up_tables(spark, folder):
    kept = dict.fromkeys(V.NOTICE_FIELDS, "Sim") | {"dt_notific": "05/05/2020", "nu_idade_n": "30", "id_mn_resi": "x", "src_file": "a"}
    notices = spark.createDataFrame([kept, kept | {"id_mn_resi": None}], ", ".join(f"{c} string" for c in [*V.NOTICE_FIELDS, "src_file"]))
    notices.write.parquet(f"{folder}/notices.parquet")
    spark.createDataFrame([(1, "x", "2020", 3100001, 10, "MG")], PEOPLE).write.parquet(f"{folder}/city_population.parquet")
    return notices.schema


def test_rejects_are_told_without_storing_the_notifications(spark, scratch, monkeypatch):
    made_up_tables(spark, scratch)
    stored = []

    def materialized(spark, name, inputs, build):
        stored.append(name)
        return spark.createDataFrame([("x", "x")], MATCHES) if name == "city_matches" else build()

    monkeypatch.setattr(catalog.store, "materialized", materialized)
    assert [r.reason for r in catalog.quarantine_rejected_notifications(spark, scratch).collect()] == ["no_city"]
    assert set(stored) == {"city_matches"}


def test_streamed_silver_stores_only_the_matches_beside_its_tables(spark, scratch, monkeypatch):
    schema, stored = made_up_tables(spark, scratch), []
    monkeypatch.setattr(silver, "match_city_names", lambda *_: spark.createDataFrame([("x", "x")], MATCHES), raising=False)
    monkeypatch.setattr(silver, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    people = spark.read.parquet(f"{scratch}/city_population.parquet")
    rows = silver.stream_silver(spark, f"{scratch}/notices.parque[t]", schema, people, f"{scratch}/out")
    assert rows.columns == V.SILVER_COLUMNS and rows.count() == 1
    assert stored and all(columns == ["id_mn_resi", "match"] for columns in stored)


def test_all_categories_are_counted_in_one_pass(spark):
    assert sum(isinstance(stage, StringIndexer) for stage in models._repeat_pipeline().getStages()) == 1


def test_fields_of_many_datasets_are_one_scan(spark):
    files = spark.createDataFrame([(d, f"{d}/1.csv", "UTF-8", bytearray(b"n\n1\n")) for d in ("one", "two", "three")], "dataset string, path string, encoding string, content binary")
    fields = dataset_tables.load_dataset_tables(files)
    assert fields.count() == 3 and "Union" not in fields._jdf.queryExecution().analyzed().toString()
