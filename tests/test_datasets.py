"""Landed CSV files of any dataset (made-up files, some broken on purpose)."""

import datetime
import gzip
import hashlib
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from civiclake.plans import catalog, datasets
from civiclake.sources.files import list_landed_files, write_files

RAW = "path string, dataset string, file_name string, modified_at timestamp, size_bytes bigint, content binary"
BOM = b"\xef\xbb\xbf"


def raw(spark, files):
    rows = [(p, *p.split("/"), datetime.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, RAW)


def test_repair_and_write(spark, scratch):
    files = {
        "d/plain.csv": b"a;b\n1;2\n",
        "d/zip.CSV?v=2": gzip.compress(BOM + BOM + "á;b\r\r\n1\r;2\r\n".encode()),
        "d/latin.csv": "São\r\n".encode("latin-1"),
        "d/broken.csv": b"\x1f\x8bnot gzip\r\n",
        "d/empty.csv": b"",
        "d/_stray.csv": b"x",
        "d/leia-me.txt": b"x",
    }
    repaired = datasets.repaired_files(raw(spark, files))
    found = {r.path: r for r in write_files(repaired, f"{scratch}/landing").collect()}
    want = {
        "d/plain.csv": (False, "UTF-8", False, files["d/plain.csv"]),
        "d/zip.CSV?v=2": (True, "UTF-8", True, "á;b\n1\r;2\n".encode()),
        "d/latin.csv": (False, "ISO-8859-1", True, "São\n".encode()),
        "d/broken.csv": (True, None, False, files["d/broken.csv"]),
        "d/empty.csv": (False, "UTF-8", False, b""),
    }
    assert {p: (r.was_gzip, r.encoding, r.changed, r.content_md5) for p, r in found.items()} == {p: (*w[:3], hashlib.md5(w[3]).hexdigest()) for p, w in want.items()}
    for path, (*_, content) in want.items():
        with open(f"{scratch}/landing/{path}", "rb") as file:
            assert file.read() == content and found[path].size_bytes == len(content)
    assert not [f for _, _, names in os.walk(f"{scratch}/landing") for f in names if f.endswith(".part")]
    again = datasets.repaired_files(list_landed_files(spark, f"{scratch}/landing"))
    assert again.count() == 4 and again.where("changed").isEmpty()


def test_paths_that_leave_the_folder_are_not_written(spark, scratch):
    files = spark.createDataFrame([("../out.csv", bytearray(b"x")), ("d/..", bytearray(b"x")), ("d/a", None)], "path string, content binary")
    assert [r.size_bytes for r in write_files(files, f"{scratch}/landing").collect()] == [None] * 3
    assert not os.path.exists(f"{scratch}/out.csv")


def test_schemas(spark):
    files = {
        "d/1.csv": b"id;code;price;day;mixed;id;none\n1;007;1,5;01/02/2020;1;x;\n-2;1;2;29/02/2020;01/01/2020;y\n",
        "d/2.csv": b'price;id;Id\n3.25;9223372036854775807;"a;b"\n\n0;;\n',
        "e/3.csv": b"id\n9223372036854775808\n",
        "e/4.csv": b"id;day\n",
        "e/5.csv": b"",
    }
    found = datasets.infer_schemas(datasets.repaired_files(raw(spark, files))).collect()
    assert {(r.dataset, r.column_name): tuple(r)[2:] for r in found} == {
        ("d", "id"): ("integer", 2, 3, 1), ("d", "code"): ("text", 1, 2, 0), ("d", "price"): ("decimal", 2, 4, 0),
        ("d", "day"): ("date", 1, 2, 0), ("d", "mixed"): ("text", 1, 2, 0), ("d", "none"): ("text", 1, 0, 2),
        ("d", "Id"): ("text", 1, 1, 1), ("e", "id"): ("decimal", 2, 1, 0), ("e", "day"): ("text", 1, 0, 0),
    }


def plain_kind(values):
    real = lambda v: re.fullmatch(r"\d\d/\d\d/\d{4}", v) and _date(v)
    tests = {
        "integer": lambda v: re.fullmatch(r"-?(0|[1-9][0-9]*)", v) and -(2**63) <= int(v) < 2**63,
        "decimal": lambda v: re.fullmatch(r"-?(0|[1-9][0-9]*)([,.][0-9]+)?", v),
        "date": real,
    }
    return next((k for k, test in tests.items() if values and all(map(test, values))), "text")


def _date(text):
    try:
        return datetime.datetime.strptime(text, "%d/%m/%Y")
    except ValueError:
        return None


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_schemas_equal_a_plain_reading(spark, data_dir, size):
    base, values = os.path.join(data_dir, size), defaultdict(list)
    for r in datasets.repaired_files(spark.read.parquet(f"{base}/raw_files.parquet")).where("encoding is not null").collect():
        header, *lines = bytes(r.content).decode().split("\n")
        names = header.split(";")
        for name in names if r.content else []:
            values[r.dataset, name]
        for line in filter(None, lines):
            parts = line.split('"')
            fields = "".join(p.replace(";", "\0") if i % 2 == 0 else p for i, p in enumerate(parts)).split("\0")
            for name, value in zip(names, fields + [""] * len(names)):
                values[r.dataset, name].append(value)
    found = {(r.dataset, r.column_name): (r.type, r.filled, r.missing) for r in catalog.infer_landed_schemas(spark, base).collect()}
    assert found == {k: (plain_kind([*filter(None, v)]), sum(map(bool, v)), v.count("")) for k, v in values.items()}


def test_contracts_and_their_rejects(spark):
    head = "DATA_ASSINATURA;NUMERO_CONTRATO;ORGAO;FORNECEDOR_DOC;OBJETO;VALOR"
    files = {
        "c/1.csv": f"{head}\n01/02/2020;7;A;007;x;10,5\n01/02/2020;7;A;007;x;10,50\n;8;A;1;x;1\n31/02/2020;9;A;1;x;1\n".encode(),
        "c/2.csv": f"{head};EXTRA\n01/02/2020;7;A;007;x;10,50;e\n01/02/2020;;A;1;x;1\n01/02/2020;10;;;;9999999999999999,99\n01/02/2020;11;A;1;x;1.5\n".encode(),
        "c/3.csv": b"NUMERO_CONTRATO;ORGAO\n1;2\n",
    }
    lines = datasets.contract_lines(datasets.repaired_files(raw(spark, files)))
    day = datetime.date(2020, 2, 1)
    assert {tuple(r) for r in datasets.contracts(lines).collect()} == {
        ("7", "A", "007", "x", Decimal("10.50"), day, 2), ("10", None, None, None, Decimal("9999999999999999.99"), day, 1)
    }
    rejects = {(r.path, r.line_no): r.reason for r in datasets.unreadable_contract_lines(lines).collect()}
    assert rejects == {("c/1.csv", 3): "bad_date", ("c/1.csv", 4): "bad_date", ("c/2.csv", 2): "no_number", ("c/2.csv", 4): "bad_amount"}
