"""Reporting indicators over the silver and gold layers.

All of them aggregate first (map-side partial aggregation on the fact rows) and run any
window over the small aggregated tables only, partitioned by city or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake import vocabulary as V


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("data_notificacao"))


def rate_per_100k_by_city_year(silver: DataFrame) -> DataFrame:
    """Notifications and notifications per 100,000 inhabitants per city code and year."""
    g = _with_year(silver).groupBy("cod_ibge_cidade", "year").agg(
        F.count(F.lit(1)).alias("notifications"), F.max("populacao_estimada").alias("population")
    )
    return g.withColumn("rate_per_100k", F.try_divide(F.col("notifications") * F.lit(100000.0), F.col("population")))


def counts_by_age_band_year(gold: DataFrame) -> DataFrame:
    """Notifications per year and age band, with the band's share of the year."""
    g = _with_year(gold).groupBy("year", "faixa_etaria").agg(F.count(F.lit(1)).alias("notifications"))
    share = F.col("notifications") / F.sum("notifications").over(Window.partitionBy("year"))
    return g.withColumn("share", share.cast("double"))


VIOLENCE_TYPES = [
    ("fisica", "violencia_fisica"),
    ("psicologica", "violencia_psicologica"),
    ("sexual", "violencia_sexual"),
    ("autoprovocada", "lesao_autoprovocada"),
]


def violence_type_by_year(silver: DataFrame) -> DataFrame:
    """Per year and type of violence: notifications answering yes and their share of the year."""
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(col) == F.lit(V.YES)).alias(name) for name, col in VIOLENCE_TYPES]
    g = _with_year(silver).groupBy("year").agg(*aggs)
    stacked = g.select(
        "year",
        "total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("t"), F.col(n).alias("n")) for n, _ in VIOLENCE_TYPES])).alias("v"),
    )
    return stacked.select(
        "year",
        F.col("v.t").alias("violence_type"),
        F.col("v.n").alias("notifications"),
        (F.col("v.n") / F.col("total")).cast("double").alias("share"),
    )


def repeat_share_by_city(gold: DataFrame) -> DataFrame:
    """Per city code: notifications, repeat and first-time cases, and the repeat share."""
    repeat, first = V.REPEAT_LABELS["Sim"], V.REPEAT_LABELS["Não"]
    g = gold.groupBy("cod_ibge_cidade").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_if(F.col("aconteceu_outras_vezes") == repeat).alias("repeat_cases"),
        F.count_if(F.col("aconteceu_outras_vezes") == first).alias("first_cases"),
    )
    known = F.col("repeat_cases") + F.col("first_cases")
    return g.withColumn("repeat_share", F.when(known > 0, F.col("repeat_cases") / known).cast("double"))


def top_cities_by_rate(rates: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` cities by rate in each year (ties by lower code), ranked from 1."""
    w = Window.partitionBy("year").orderBy(F.desc("rate_per_100k"), F.asc("cod_ibge_cidade"))
    ranked = rates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("year", "rank", "cod_ibge_cidade", "notifications", "rate_per_100k")


def yoy_change_by_city(rates: DataFrame) -> DataFrame:
    """Per city and year: notifications, the previous year's (0 if absent) and the change."""
    prev_year = Window.partitionBy("cod_ibge_cidade").orderBy("year").rangeBetween(-1, -1)
    out = rates.select("cod_ibge_cidade", "year", "notifications").withColumn(
        "previous", F.coalesce(F.sum("notifications").over(prev_year), F.lit(0)).cast("long")
    )
    out = out.withColumn("change", F.col("notifications") - F.col("previous"))
    return out.withColumn(
        "pct_change",
        F.when(F.col("previous") != 0, F.lit(100.0) * F.col("change") / F.col("previous")).cast("double"),
    )


def rolling_three_year_rate(rates: DataFrame) -> DataFrame:
    """Per city and year: notifications, years present and mean rate over years year-2..year."""
    w = Window.partitionBy("cod_ibge_cidade").orderBy("year").rangeBetween(-2, 0)
    return rates.select(
        "cod_ibge_cidade",
        "year",
        F.sum("notifications").over(w).cast("long").alias("notifications_3y"),
        F.count(F.lit(1)).over(w).cast("int").alias("years_present"),
        F.avg("rate_per_100k").over(w).alias("avg_rate_3y"),
    )


def monthly_counts_by_city(silver: DataFrame) -> DataFrame:
    """Per city and month: notifications and the running total since January."""
    g = silver.groupBy("cod_ibge_cidade", F.trunc("data_notificacao", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("notifications")
    )
    w = (
        Window.partitionBy("cod_ibge_cidade", F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return g.withColumn("ytd_notifications", F.sum("notifications").over(w).cast("long"))


def place_by_race_group(gold: DataFrame) -> DataFrame:
    """Race group x place of incident: notifications and share within the race group."""
    g = gold.groupBy("raca_cor", "local_ocorrencia").agg(F.count(F.lit(1)).alias("notifications"))
    share = F.col("notifications") / F.sum("notifications").over(Window.partitionBy("raca_cor"))
    return g.withColumn("share_in_race", share.cast("double"))


def notifications_rollup(gold: DataFrame) -> DataFrame:
    """Counts at every level of year > age band > race group, with subtotals and total."""
    g = _with_year(gold).rollup("year", "faixa_etaria", "raca_cor").agg(
        F.count(F.lit(1)).alias("notifications"),
        (3 - F.grouping("year") - F.grouping("faixa_etaria") - F.grouping("raca_cor")).alias("level"),
    )
    return g.select(F.col("level").cast("int").alias("level"), "year", "faixa_etaria", "raca_cor", "notifications")


AGE_BAND_COLUMNS = ["a_0_14", "a_15_24", "a_25_29", "a_30_40", "a_41_50", "a_51_60", "a_61_70", "a_71_plus"]


def age_band_pivot_by_city(gold: DataFrame) -> DataFrame:
    """One row per city code with its notifications per age band as columns, and the total."""
    aggs = [
        F.count_if(F.col("faixa_etaria") == F.lit(label)).alias(col)
        for label, col in zip(V.AGE_BAND_LABELS, AGE_BAND_COLUMNS)
    ]
    g = gold.groupBy("cod_ibge_cidade").agg(*aggs, F.count(F.lit(1)).alias("total"))
    return g


def forecast_next_year_counts(rates: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares linear trend of each city's yearly notifications and next year's forecast.

    The series runs from the city's first to last year with rows, absent years counting 0.
    Only per-city sums are needed, so zero years enter through the year count alone.
    """
    per_city = rates.groupBy("cod_ibge_cidade").agg(
        F.count(F.lit(1)).alias("k"),
        F.min("year").alias("y0"),
        F.max("year").alias("last_year"),
        F.collect_list(F.struct("year", "notifications")).alias("pts"),
    )
    per_city = per_city.where(F.col("k") >= min_years)
    n = (F.col("last_year") - F.col("y0") + 1).cast("double")
    # x is centred on the series mean so the sums stay well conditioned.
    xbar = (F.col("last_year") - F.col("y0")).cast("double") / 2.0
    sy = F.aggregate("pts", F.lit(0.0), lambda acc, p: acc + p["notifications"])
    sxy = F.aggregate("pts", F.lit(0.0), lambda acc, p: acc + (p["year"] - F.col("y0") - xbar) * p["notifications"])
    sxx = (n * n * n - n) / 12.0
    b = sxy / sxx
    a_at_mean = sy / n
    forecast = a_at_mean + b * ((F.col("last_year") + 1 - F.col("y0")).cast("double") - xbar)
    return per_city.select(
        "cod_ibge_cidade",
        F.col("last_year").cast("int").alias("last_year"),
        b.alias("slope"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def monthly_count_outliers(monthly: DataFrame, min_months: int = 12, z_limit: int = 3) -> DataFrame:
    """City-months whose count exceeds the city's monthly mean by more than 3 population SDs.

    Each city's months run from its first to last month with rows, absent months counting
    0; cities with fewer than 12 such months are skipped. With M months, S the sum and Q
    the sum of squares of the counts, the test n > mean + 3 sd is decided exactly in
    integers as n M - S > 0 and (n M - S)^2 > 9 (M Q - S^2), so ties at the threshold never
    depend on floating-point rounding.
    """
    dec = "decimal(38,0)"
    stats = monthly.groupBy("cod_ibge_cidade").agg(
        F.min("month").alias("m0"),
        F.max("month").alias("m1"),
        F.sum("notifications").cast(dec).alias("s"),
        F.sum(F.col("notifications").cast(dec) * F.col("notifications").cast(dec)).alias("q"),
    )
    stats = stats.withColumn("m", (F.months_between("m1", "m0").cast("int") + 1).cast(dec)).where(
        F.col("m") >= min_months
    )
    stats = stats.withColumn("spread", F.col("m") * F.col("q") - F.col("s") * F.col("s"))
    j = monthly.join(stats.select("cod_ibge_cidade", "m", "s", "spread"), "cod_ibge_cidade")
    dev = F.col("notifications").cast(dec) * F.col("m") - F.col("s")
    limit2 = F.lit(z_limit * z_limit).cast(dec)
    out = j.where((F.col("spread") > 0) & (dev > 0) & (dev * dev > limit2 * F.col("spread")))
    mean = F.col("s").cast("double") / F.col("m").cast("double")
    sd = F.sqrt(F.col("spread").cast("double")) / F.col("m").cast("double")
    out = out.select("cod_ibge_cidade", "month", "notifications", mean.alias("mean"), sd.alias("sd"))
    return out.withColumn("z", (F.col("notifications") - F.col("mean")) / F.col("sd"))


def rates_by_microregion(members: DataFrame, yearly_population: DataFrame, silver: DataFrame) -> DataFrame:
    """Yearly notifications per 100,000 inhabitants of each microregion.

    The population is that of all members with one in that year, so municipalities that report
    nothing (`silent`) count too. Notifications are counted by municipality before they meet the members.
    """
    counts = silver.groupBy(F.col("cod_ibge_cidade").alias("city_ibge_code"), F.year("data_notificacao").alias("year")).agg(F.count("*").alias("n"))
    rows = members.join(yearly_population, "city_ibge_code").join(counts, ["city_ibge_code", "year"], "left")
    found = rows.groupBy("microregion", "year").agg(
        F.first("name").alias("name"),
        F.count("*").alias("municipalities"),
        F.sum("estimated_population").alias("population"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("notifications"),
        F.count_if(F.col("n").isNull()).alias("silent"),
    )
    return found.withColumn("rate_per_100k", F.try_divide(F.col("notifications") * 100000.0, F.col("population")))
