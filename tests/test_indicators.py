"""Indicators against independent pandas computations over the same silver rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from civiclake.plans import indicators, notifications
from civiclake.sources.tables import read_table


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    silver = notifications.build_silver(read_table(spark, base, "notices"), read_table(spark, base, "city_population")).checkpoint()
    gold = notifications.gold_from_silver(silver)
    return silver, gold, silver.toPandas(), gold.toPandas()


def _rows(df, cols):
    return sorted(
        (tuple(None if (isinstance(v, float) and math.isnan(v)) else (round(v, 6) if isinstance(v, float) else v) for v in r) for r in df[cols].itertuples(index=False)),
        key=repr,
    )


def _spark_rows(sdf, cols):
    return _rows(sdf.toPandas(), cols)


def _rates_pd(sp):
    sp = sp.assign(year=pd.to_datetime(sp.data_notificacao).dt.year)
    g = sp.groupby(["cod_ibge_cidade", "year"]).agg(notifications=("idade", "size"), population=("populacao_estimada", "max")).reset_index()
    g["rate_per_100k"] = g.notifications * 100000.0 / g.population
    return g


def test_rates_yoy_rolling_top_forecast(layers):
    silver, _, sp, _ = layers
    rates = indicators.rate_per_100k_by_city_year(silver)
    exp = _rates_pd(sp)
    cols = ["cod_ibge_cidade", "year", "notifications", "population", "rate_per_100k"]
    assert _spark_rows(rates, cols) == _rows(exp, cols)

    idx = {(r.cod_ibge_cidade, r.year): r for r in exp.itertuples(index=False)}
    yoy = []
    roll = []
    for (c, y), r in idx.items():
        prev = idx[(c, y - 1)].notifications if (c, y - 1) in idx else 0
        yoy.append((c, y, r.notifications, prev, r.notifications - prev, (100.0 * (r.notifications - prev) / prev) if prev else None))
        win = [idx[(c, yy)] for yy in (y - 2, y - 1, y) if (c, yy) in idx]
        roll.append((c, y, sum(w.notifications for w in win), len(win), sum(w.rate_per_100k for w in win) / len(win)))
    yoy_cols = ["cod_ibge_cidade", "year", "notifications", "previous", "change", "pct_change"]
    assert _spark_rows(indicators.yoy_change_by_city(rates), yoy_cols) == _rows(pd.DataFrame(yoy, columns=yoy_cols), yoy_cols)
    roll_cols = ["cod_ibge_cidade", "year", "notifications_3y", "years_present", "avg_rate_3y"]
    assert _spark_rows(indicators.rolling_three_year_rate(rates), roll_cols) == _rows(pd.DataFrame(roll, columns=roll_cols), roll_cols)

    top = exp.sort_values(["year", "rate_per_100k", "cod_ibge_cidade"], ascending=[True, False, True])
    top = top.assign(rank=top.groupby("year").cumcount() + 1)
    top = top[top["rank"] <= 10]
    top_cols = ["year", "rank", "cod_ibge_cidade", "notifications", "rate_per_100k"]
    assert _spark_rows(indicators.top_cities_by_rate(rates), top_cols) == _rows(top, top_cols)

    fc = []
    for c, g in exp.groupby("cod_ibge_cidade"):
        if len(g) < 3:
            continue
        years = np.arange(g.year.min(), g.year.max() + 1)
        y = np.array([g.set_index("year").notifications.get(v, 0) for v in years], dtype=float)
        b, a = np.polyfit(years.astype(float), y, 1)
        fc.append((c, int(years[-1]), b, max(0.0, a + b * (years[-1] + 1))))
    got = {r.cod_ibge_cidade: r for r in indicators.forecast_next_year_counts(rates).collect()}
    assert set(got) == {f[0] for f in fc}
    for c, last, b, f in fc:
        assert got[c].last_year == last and abs(got[c].slope - b) < 1e-6 and abs(got[c].forecast - f) < 1e-5


def test_monthly_counts_and_outliers(layers):
    silver, _, sp, _ = layers
    sp = sp.assign(month=pd.to_datetime(sp.data_notificacao).dt.to_period("M").dt.to_timestamp().dt.date)
    m = sp.groupby(["cod_ibge_cidade", "month"]).size().rename("notifications").reset_index().sort_values(["cod_ibge_cidade", "month"])
    m["y"] = [d.year for d in m.month]
    m["ytd_notifications"] = m.groupby(["cod_ibge_cidade", "y"]).notifications.cumsum()
    cols = ["cod_ibge_cidade", "month", "notifications", "ytd_notifications"]
    monthly = indicators.monthly_counts_by_city(silver)
    assert _spark_rows(monthly, cols) == _rows(m, cols)

    out = []
    for c, g in m.groupby("cod_ibge_cidade"):
        first, last = pd.Period(g.month.min(), "M"), pd.Period(g.month.max(), "M")
        months = pd.period_range(first, last, freq="M")
        if len(months) < 12:
            continue
        counts = g.set_index(pd.PeriodIndex(g.month, freq="M")).notifications.reindex(months, fill_value=0)
        mean, sd = counts.astype(float).mean(), counts.astype(float).std(ddof=0)
        big_m, s, q = len(months), int(counts.sum()), int((counts * counts).sum())
        for per, v in counts.items():
            dev = int(v) * big_m - s
            # exact form of v > mean + 3 sd
            if big_m * q - s * s > 0 and dev > 0 and dev * dev > 9 * (big_m * q - s * s):
                out.append((c, per.to_timestamp().date(), int(v), mean, sd, (v - mean) / sd))
    ocols = ["cod_ibge_cidade", "month", "notifications", "mean", "sd", "z"]
    assert _spark_rows(indicators.monthly_count_outliers(monthly), ocols) == _rows(pd.DataFrame(out, columns=ocols), ocols)


def test_gold_crosstabs(layers):
    _, gold, _, gp = layers
    gp = gp.assign(year=pd.to_datetime(gp.data_notificacao).dt.year)
    age = gp.groupby(["year", "faixa_etaria"]).size().rename("notifications").reset_index()
    age["share"] = age.notifications / age.groupby("year").notifications.transform("sum")
    cols = ["year", "faixa_etaria", "notifications", "share"]
    assert _spark_rows(indicators.counts_by_age_band_year(gold), cols) == _rows(age, cols)

    place = gp.groupby(["raca_cor", "local_ocorrencia"]).size().rename("notifications").reset_index()
    place["share_in_race"] = place.notifications / place.groupby("raca_cor").notifications.transform("sum")
    pcols = ["raca_cor", "local_ocorrencia", "notifications", "share_in_race"]
    assert _spark_rows(indicators.place_by_race_group(gold), pcols) == _rows(place, pcols)

    rollup = indicators.notifications_rollup(gold).toPandas()
    total = len(gp)
    for level in range(4):
        assert rollup[rollup.level == level].notifications.sum() == total
    assert len(rollup[rollup.level == 3]) == len(gp.groupby(["year", "faixa_etaria", "raca_cor"]))

    pivot = indicators.age_band_pivot_by_city(gold).toPandas().set_index("cod_ibge_cidade")
    assert (pivot[indicators.AGE_BAND_COLUMNS].sum(axis=1) == pivot.total).all()
    assert pivot.total.sum() == total

    rep = gp.groupby("cod_ibge_cidade").aconteceu_outras_vezes.agg(
        notifications="size", repeat_cases=lambda s: (s == "Reincidente").sum(), first_cases=lambda s: (s == "Primeira vez").sum()
    ).reset_index()
    known = rep.repeat_cases + rep.first_cases
    rep["repeat_share"] = np.where(known > 0, rep.repeat_cases / known.replace(0, 1), np.nan)
    rcols = ["cod_ibge_cidade", "notifications", "repeat_cases", "first_cases", "repeat_share"]
    assert _spark_rows(indicators.repeat_share_by_city(gold), rcols) == _rows(rep, rcols)
