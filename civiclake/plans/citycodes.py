"""Notifications whose city of residence is given as an official code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import strip_outer_space
from civiclake.plans.notifications import clean_notifications


def typed_code(spelling: str) -> Column:
    """The six digits, if the spelling is a city code; else NULL."""
    text = strip_outer_space(F.col(spelling))
    return F.when(text.rlike("^[0-9]{6}$"), text)


def coded_population(population: DataFrame) -> DataFrame:
    """Population rows with an official code, and the six digits that people type for it (city_code)."""
    return population.where("city_ibge_code between 1000000 and 9999999").withColumn("city_code", F.expr("cast(city_ibge_code div 10 as string)"))


def cities_by_code(known: DataFrame) -> DataFrame:
    """(city_code, city_ibge_code, city, state_code): the city behind each typed code."""
    first = F.min_by(F.struct("city_ibge_code", "city", "state_code"), "ord")
    return known.groupBy("city_code").agg(first.alias("c")).select("city_code", "c.*")


def resolve_city_codes(notices: DataFrame, population: DataFrame) -> DataFrame:
    """Names the city of each six-digit code typed instead of a name, and counts what that would recover.

    A code is an official seven-digit code without its last digit. ``recoverable_rows`` are the
    notifications that silver would keep if codes were resolved: cleaned, with date and age, and
    with a population estimate of the city for their year. Of repeated population rows the one
    with the lowest ``ord`` counts. Codes that fit no city stay, with NULLs.
    """
    rows = notices.select(typed_code("id_mn_resi").alias("city_code")).where("city_code is not null").groupBy("city_code").agg(F.count("*").alias("notice_rows"))
    known = coded_population(population)
    cities = cities_by_code(known)

    clean = clean_notifications(notices).where("data_notificacao is not null and idade is not null")
    clean = clean.select(typed_code("cidade_residencia").alias("city_code"), F.year("data_notificacao").alias("year")).where("city_code is not null")
    yearly = known.groupBy("city_ibge_code", F.col("year").try_cast("int").alias("year")).agg(F.min_by("estimated_population", "ord").alias("people")).where("people is not null")
    usable = clean.groupBy("city_code", "year").agg(F.count("*").alias("n")).join(cities, "city_code").join(yearly, ["city_ibge_code", "year"])
    usable = usable.groupBy("city_code").agg(F.sum("n").alias("recoverable_rows"))
    out = rows.join(cities, "city_code", "left").join(usable, "city_code", "left")
    return out.select("city_code", "city_ibge_code", "city", "state_code", "notice_rows", F.coalesce("recoverable_rows", F.lit(0)).alias("recoverable_rows"))
