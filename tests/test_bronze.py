"""Parsing landed notification files (contents made up for the test), batch and streaming."""

import datetime
import gzip

from civiclake import vocabulary as V
from civiclake.sources import landed_csv
from civiclake.streaming.bronze import stream_bronze

HEADER = ";".join(f.upper() for f in V.NOTICE_FIELDS)
LINE = "15/03/2021;01/01/1991;30;F;Parda;Belo Horizonte;Residência;Sim;Não;Sim;Não;Não;Um;M;H;N"
SCHEMA = "path string, dataset string, file_name string, modified_at timestamp, size_bytes bigint, content binary"


def _file(name, data, minute=0):
    return ("d/" + name, "d", name, datetime.datetime(2024, 1, 1, 0, minute), len(data), bytearray(data))


def _files():
    reordered_header = ";".join(["EXTRA"] + [f.upper() for f in reversed(V.NOTICE_FIELDS)])
    reordered_line = ";".join(["x"] + list(reversed(LINE.split(";"))))
    fields = LINE.split(";")
    fields[V.NOTICE_FIELDS.index("id_mn_resi")] = '"Belo; Horizonte"'
    quoted = ";".join(["x"] + list(reversed(fields)))
    return [
        _file("a.csv", ("﻿" + HEADER + "\r\n" + LINE + "\r\n\r\n" + LINE.replace(";30;", ";;") + "\r\n").encode("utf-8"), 1),
        _file("b.csv", (HEADER + "\n" + LINE.replace("Residência", "Residência") + "\n").encode("latin-1"), 2),
        _file("c.csv", (reordered_header + "\n" + reordered_line + "\n" + quoted + "\n").encode("utf-8"), 3),
        _file("d.csv", b"", 4),
        _file("e.csv", gzip.compress((HEADER + "\n" + LINE + "\n").encode("utf-8")), 5),
        _file("_leia.csv", (HEADER + "\n" + LINE + "\n").encode("utf-8"), 6),
        _file("f.csv", b"NUMERO;VALOR\n1;2\n", 7),
    ]


def test_batch_parse(spark):
    rows, bad = landed_csv.parse_notification_files(spark.createDataFrame(_files(), SCHEMA))
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("c.csv", 1), ("c.csv", 2)}
    assert got[("a.csv", 1)].local_ocor == "Residência"
    assert got[("a.csv", 2)].nu_idade_n is None
    assert got[("b.csv", 1)].local_ocor == "Resid�ncia"
    assert got[("c.csv", 1)].dt_notific == "15/03/2021" and got[("c.csv", 1)].ident_gen == "N"
    assert got[("c.csv", 2)].id_mn_resi == "Belo; Horizonte"
    assert {r.file_name: r.reason for r in bad.collect()} == {
        "d.csv": "empty_file", "e.csv": "no_notification_header", "f.csv": "no_notification_header"
    }
    report = {r.file_name: r for r in landed_csv.raw_header_report(spark.createDataFrame(_files(), SCHEMA)).collect()}
    assert report["e.csv"].is_gzip and not report["a.csv"].is_gzip
    assert not report["b.csv"].valid_utf8 and report["a.csv"].valid_utf8
    assert report["c.csv"].extra == ["EXTRA"] and not report["c.csv"].same_order and report["c.csv"].missing == []
    assert report["a.csv"].same_order and report["f.csv"].missing == [f.upper() for f in V.NOTICE_FIELDS]
    assert "_leia.csv" not in report


def test_stream_equals_batch_and_resumes(spark, scratch):
    files = _files()
    src = f"{scratch}/arrivals"
    # Files arrive as three Parquet files; the stream runs twice over the checkpoint.
    for i, chunk in enumerate([files[:2], files[2:5], files[5:]]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        if i == 1:
            first = stream_bronze(spark, src, spark.read.parquet(src).schema, f"{scratch}/out", f"{scratch}/ckpt", 1)
            assert first.count() == 5
    streamed = stream_bronze(spark, src, spark.read.parquet(src).schema, f"{scratch}/out", f"{scratch}/ckpt", 1)
    batch = landed_csv.load_bronze_notifications(spark.createDataFrame(files, SCHEMA))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
