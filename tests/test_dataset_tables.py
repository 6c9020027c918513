"""Typed tables of any dataset (made-up files, some odd on purpose)."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civiclake.plans import catalog, dataset_tables, datasets
from tests.test_datasets import raw


def test_typed_tables_and_their_fields(spark):
    long = "1" * 39
    files = {
        "d-1/1.csv": f"id;price;day;ID;huge;path;\n7;1,50;01/02/2020;a;{long},250;x;y\n\n-0;-0,00;;b\n".encode(),
        "d-1/2.csv": b"price;id;a.b`c\n0.0000000001;8;2,0x\n",
        "e/1.csv": b"code\n007\n",
        "e/2.csv": b"",
    }
    found = {(r.path, r.line_no, r.column_name): (r.type, r.value) for r in dataset_tables.load_dataset_tables(datasets.repaired_files(raw(spark, files))).collect()}
    assert found == {
        ("d-1/1.csv", 1, "id"): ("integer", "7"), ("d-1/1.csv", 1, "price"): ("decimal", "1.5"), ("d-1/1.csv", 1, "day"): ("date", "2020-02-01"),
        ("d-1/1.csv", 1, "ID"): ("text", "a"), ("d-1/1.csv", 1, "huge"): ("decimal", f"{long}.25"), ("d-1/1.csv", 1, "path"): ("text", "x"),
        ("d-1/1.csv", 1, ""): ("text", "y"), ("d-1/1.csv", 2, "id"): ("integer", "0"), ("d-1/1.csv", 2, "price"): ("decimal", "0"),
        ("d-1/1.csv", 2, "ID"): ("text", "b"), ("d-1/2.csv", 1, "price"): ("decimal", "0.0000000001"), ("d-1/2.csv", 1, "id"): ("integer", "8"),
        ("d-1/2.csv", 1, "a.b`c"): ("text", "2,0x"), ("e/1.csv", 1, "code"): ("text", "007"),
    }
    table = spark.table("dataset_d_1")
    assert table.schema["price"].dataType.simpleString() == "decimal(11,10)" and table.schema["day"].dataType.simpleString() == "date"
    assert table.agg(F.sum("price")).first()[0] == Decimal("1.5000000001")


def test_no_files_give_no_fields(spark):
    assert dataset_tables.load_dataset_tables(datasets.repaired_files(raw(spark, {"d/1.csv": b"x"}).limit(0))).count() == 0


def test_a_dataset_that_fails_keeps_its_table_and_the_others_load(spark, monkeypatch):
    load = lambda **files: dataset_tables.load_dataset_tables(datasets.repaired_files(raw(spark, {f"{d}/1.csv": c for d, c in files.items()})))
    load(bad=b"n\n1\n", good=b"n\n1\n")
    replace = dataset_tables.replace_table

    def failing(rows, name):
        return replace(rows.withColumn("n", F.raise_error(F.lit("disk full")).cast("bigint")) if name == "dataset_bad" else rows, name)

    monkeypatch.setattr(dataset_tables, "replace_table", failing)
    with pytest.raises(ExceptionGroup) as error:
        load(bad=b"n\n2\n", good=b"n\n2\n")
    assert len(error.value.exceptions) == 1
    assert [spark.table(f"dataset_{d}").first().n for d in ("bad", "good")] == [1, 2]


def test_names_of_tables_stay_apart():
    names = [dataset_tables.table_name(d) for d in ("a-b", "a_b", "A-b", "a b", "ab")]
    assert len(set(names)) == 5 and names[0] == "dataset_a_b"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_every_filled_field_is_in_a_table(spark, data_dir, size):
    base = os.path.join(data_dir, size)
    loaded = catalog.load_dataset_tables(spark, base).groupBy("dataset", "column_name", "type").count().collect()
    inferred = catalog.infer_landed_schemas(spark, base).where("filled > 0").select("dataset", "column_name", "type", "filled").collect()
    assert sorted(map(tuple, loaded)) == sorted(map(tuple, inferred))
