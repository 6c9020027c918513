"""Repeated records are found without moving the records that occur once."""

import datetime

from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.operators.repeats import possible_repeats, repeat_flags
from civiclake.plans import corrections, quality
from plans import rows_moved


def made_up_notices(spark):
    """300 records of their own, one that two files hold, one twice in a file, and one without any value."""
    base = dict.fromkeys(V.NOTICE_FIELDS, "x")
    rows = [(base | {"id_mn_resi": str(i)}, "a", 1) for i in range(300)]
    rows += [(base | {"id_mn_resi": "both"}, f, d) for f, d in (("a", 1), ("b", 2), ("b", 1))]
    rows += [(base | {"id_mn_resi": "twice"}, "a", 1)] * 2 + [(dict.fromkeys(V.NOTICE_FIELDS), f, 1) for f in "ab"]
    rows = [r | {"src_file": f, "loaded_at": datetime.datetime(2020, 1, d)} for r, f, d in rows]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*V.NOTICE_FIELDS, "src_file"]) + ", loaded_at timestamp_ntz")


def test_no_repeat_is_missed_however_few_the_slots(spark):
    notices = made_up_notices(spark)
    assert possible_repeats(notices, V.NOTICE_FIELDS).count() == 7
    flagged, may_repeat = repeat_flags(notices, V.NOTICE_FIELDS, slots=64)
    cities = {r.id_mn_resi for r in flagged.where(may_repeat).collect()}
    assert {"both", "twice", None} <= cities and len(cities) < 303


def test_republished_rows_are_dropped_without_moving_the_others(spark):
    notices = made_up_notices(spark)
    assert rows_moved(notices.distinct()) > 300
    kept = corrections.without_republished(notices)
    assert rows_moved(kept) <= 14 and kept.count() == 300 + 2 + 2 + 1


def test_corrected_gold_moves_no_record_of_its_own(spark):
    people = spark.createDataFrame([(1, "x", "2020", 3100001, 10, "MG")], "ord long, city string, year string, city_ibge_code long, estimated_population long, state_code string")
    notices = made_up_notices(spark).withColumns({"dt_notific": F.lit("05/05/2020"), "nu_idade_n": F.lit("30")})
    matches = notices.select("id_mn_resi", F.lit("x").alias("match")).where("id_mn_resi is not null").distinct()
    gold = corrections.corrected_gold(notices, matches, people)
    assert rows_moved(gold) <= 14 and gold.count() == 300 + 2 + 2


def test_duplicates_are_counted_without_moving_the_others(spark):
    found = quality.duplicate_notification_rows(made_up_notices(spark))
    assert rows_moved(found) <= 14
    assert sorted((str(r.id_mn_resi), r.copies, r.files) for r in found.collect()) == [("None", 2, 2), ("both", 3, 2), ("twice", 2, 1)]


def test_shared_records_are_counted_without_moving_the_others(spark):
    found = quality.file_overlap_report(made_up_notices(spark))
    assert rows_moved(found) <= 14
    assert [tuple(r) for r in found.collect()] == [("a", "b", 2)]
