import datetime
import os
from collections import Counter

import pytest

from civiclake.plans import delays


def plain_estimate(rows):
    """The definition, term by term, over (day, loaded) pairs."""
    number = lambda d: d.year * 12 + d.month
    newest = max(number(loaded) for _, loaded in rows)
    counts = Counter((number(day), max(0, number(loaded) - number(day))) for day, loaded in rows)
    months = {m for m, _ in counts}
    age = {m: max(0, newest - m) for m in months}
    until = lambda m, d: sum(counts[m, k] for k in range(d + 1))
    growth = {}
    for d in range(1, max(age.values()) + 1):
        old = [m for m in months if age[m] >= d]
        below = sum(until(m, d - 1) for m in old)
        growth[d] = sum(until(m, d) for m in old) / below if below else 1.0
    out = {}
    for m in months:
        reported = expected = until(m, age[m])
        for d in range(age[m] + 1, max(age.values()) + 1):
            expected *= growth[d]
        out[datetime.date((m - 1) // 12, (m - 1) % 12 + 1, 1)] = (reported, expected, reported / expected)
    return out


def check(notices):
    rows = []
    for r in notices.collect():
        try:
            rows.append((datetime.datetime.strptime(r.dt_notific or "", "%d/%m/%Y"), r.loaded_at))
        except ValueError:
            pass
    found = {r.month: tuple(r)[1:] for r in delays.estimate_unreported(notices).collect()}
    want = plain_estimate(rows)
    assert found.keys() == want.keys()
    assert all(found[m] == pytest.approx(want[m]) for m in want)
    return found


def test_estimate_equals_its_definition(spark, data_dir):
    notices = spark.read.parquet(os.path.join(data_dir, "sf0.001", "notices.parquet")).where("length(dt_notific) = 10")
    found = check(notices)
    assert found[min(found)][2] == 1


def test_late_early_and_unreadable_rows(spark):
    day = lambda m: datetime.datetime(2024, m, 5)
    rows = [("01/01/2024", day(1)), ("01/01/2024", day(3)), ("31/12/2023", day(2)), ("01/03/2024", day(1)), ("01/03/2024", day(3)), ("x", day(9)), (None, day(9))]
    notices = spark.createDataFrame(rows, "dt_notific string, loaded_at timestamp_ntz")
    check(notices)
    assert delays.estimate_unreported(notices.limit(0)).isEmpty()
