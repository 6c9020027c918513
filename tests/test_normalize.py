"""City join key normalization: folding, case, outer space; Spark and Python agree."""

import unicodedata

from pyspark.sql import functions as F

from civiclake.functions.text import normalize_name, normalize_name_py

RAW = [
    "Belo Horizonte",
    "  SÃO JOÃO DEL-REI ",
    unicodedata.normalize("NFD", "Conceição das Alagoas"),
    "Pará de Minas\t",
    "ÇÁÉÍÓÚÂÊÔÃÕÜ çáéíóúâêôãõü",
    "Santa Bárbara  d'Oeste",
    "Ωmega",
    "",
]


def test_examples_and_laws(spark):
    df = spark.createDataFrame([(r,) for r in RAW], "raw string")
    got = dict(df.select("raw", normalize_name(F.col("raw")).alias("k")).collect())
    assert got["Belo Horizonte"] == "belo horizonte"
    assert got["  SÃO JOÃO DEL-REI "] == "sao joao del-rei"
    assert got[unicodedata.normalize("NFD", "Conceição das Alagoas")] == "conceicao das alagoas"
    assert got["Pará de Minas\t"] == "para de minas"
    assert got["ÇÁÉÍÓÚÂÊÔÃÕÜ çáéíóúâêôãõü"] == "caeiouaeoaou caeiouaeoaou"
    assert got["Santa Bárbara  d'Oeste"] == "santa barbara  d'oeste"
    for raw, key in got.items():
        assert key == normalize_name_py(raw)
    again = spark.createDataFrame([(k,) for k in got.values()], "raw string")
    twice = again.select(normalize_name(F.col("raw")).alias("k"), "raw").collect()
    assert all(r.k == r.raw for r in twice)
