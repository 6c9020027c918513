"""Streaming monthly counts against batch counting and a row-by-row watermark replay."""

import collections
import datetime
import glob
import os

import duckdb
import pandas as pd

from civiclake.functions.text import normalize_name_py
from civiclake.streaming import counts
from civiclake.streaming.counts import stream_monthly_counts, stream_watermarked_counts


def _rows(data_dir):
    path = os.path.join(data_dir, "sf0.001", "notices.parquet")
    df = duckdb.connect().execute(
        f"""SELECT id_mn_resi, loaded_at,
               CASE WHEN regexp_full_match(dt_notific, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    THEN CAST(try_strptime(dt_notific, '%d/%m/%Y') AS DATE) END AS d
            FROM read_parquet('{path}') WHERE id_mn_resi IS NOT NULL"""
    ).fetchdf()
    return path, df[df.d.notna()].sort_values("loaded_at")


def test_stream_counts_equal_batch_and_watermark_replay(spark, data_dir, scratch):
    path, df = _rows(data_dir)
    schema = spark.read.parquet(path).schema
    src = path.replace("notices.parquet", "notices.parque[t]")
    expected = collections.Counter(
        (normalize_name_py(r.id_mn_resi), pd.Timestamp(r.d).date().replace(day=1)) for r in df.itertuples(index=False)
    )
    got = stream_monthly_counts(spark, src, schema, f"{scratch}/counts", f"{scratch}/ck1")
    assert {(r.city_key, r.month): r.notifications for r in got.collect()} == dict(expected)

    accepted, dropped = collections.Counter(), collections.Counter()
    newest = None
    for _, group in df.groupby("loaded_at", sort=True):
        for r in group.itertuples(index=False):
            d = pd.Timestamp(r.d).date()
            key = (normalize_name_py(r.id_mn_resi), d.replace(day=1))
            if newest is not None and (newest - d).days > 90:
                dropped[key] += 1
            else:
                accepted[key] += 1
        top = pd.Timestamp(group.d.max()).date()
        newest = top if newest is None or top > newest else newest
    wm = stream_watermarked_counts(spark, src, schema, f"{scratch}/wm", f"{scratch}/ck2")
    got_wm = {(r.city_key, r.month): (r.notifications, r.dropped_late) for r in wm.collect()}
    assert got_wm == {k: (accepted[k], dropped[k]) for k in set(accepted) | set(dropped)}


def test_watermark_does_not_depend_on_where_the_stream_is_cut(spark, scratch):
    """Made-up arrivals: the second and third share a loaded_at, the last lacks one."""
    rows = [("a", "01/01/2020", 1), ("a", "01/12/2020", 2), ("b", "01/02/2020", 2), ("b", "02/02/2020", 3), ("c", "05/12/2020", 3), ("c", "01/01/2019", None)]
    day = lambda n: n and datetime.datetime(2021, 1, n)
    table = spark.createDataFrame([(c, d, day(n)) for c, d, n in rows], "id_mn_resi string, dt_notific string, loaded_at timestamp")
    results = []
    for name, cuts in {"whole": [0, 6], "tie": [0, 2, 6], "single": range(7)}.items():
        for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            part = spark.createDataFrame(table.collect()[start:stop], table.schema).coalesce(1)
            part.write.parquet(f"{scratch}/{name}/{i}")
            for file in glob.glob(f"{scratch}/{name}/{i}/*.parquet"):
                os.utime(file, (1e9 + i, 1e9 + i))  # files are read in the order of their times
        found = stream_watermarked_counts(spark, f"{scratch}/{name}/*", table.schema, f"{scratch}/{name}-out", f"{scratch}/{name}-ck", 1)
        results.append(sorted((r.city_key, r.month.isoformat(), r.notifications, r.dropped_late) for r in found.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [
        ("a", "2020-01-01", 1, 0), ("a", "2020-12-01", 1, 0), ("b", "2020-02-01", 1, 1), ("c", "2019-01-01", 1, 0), ("c", "2020-12-01", 1, 0),
    ]


def test_the_watermark_follows_from_one_row_per_date(spark, scratch, monkeypatch):
    """Made-up arrivals on three dates, 90 and 91 days before the newest, with repeats and missing or unreadable values."""
    first = datetime.datetime(2021, 5, 1)
    rows = [("a", "01/04/2021", first)] * 2 + [("a", day, first + datetime.timedelta(minutes=i)) for i in range(50) for day in ("01/01/2021", "31/12/2020")]
    rows += [("a", "31/12/2020", None), (None, "01/01/2022", first), ("a", None, first), ("a", "31/02/2022", first)]
    table = spark.createDataFrame(rows, "id_mn_resi string, dt_notific string, loaded_at timestamp")
    table.write.parquet(f"{scratch}/arrived")
    sizes, watermarks = [], counts.watermarks
    monkeypatch.setattr(counts, "watermarks", lambda seen, *more: sizes.append(seen.count()) or watermarks(seen, *more))
    found = stream_watermarked_counts(spark, f"{scratch}/arrived", table.schema, f"{scratch}/out", f"{scratch}/ck")
    assert sorted((r.month.isoformat(), r.notifications, r.dropped_late) for r in found.collect()) == [
        ("2020-12-01", 2, 49), ("2021-01-01", 50, 0), ("2021-04-01", 2, 0),
    ]
    assert sizes == [3]
