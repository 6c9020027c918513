"""Corrections of known errors: records counted twice, cities taken for a namesake in another state, and gold without them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.functions.text import normalize_name, normalize_name_py
from civiclake.operators.materialize import materialize
from civiclake.operators.repeats import repeat_flags
from civiclake.plans.citycodes import cities_by_code, coded_population, typed_code
from civiclake.plans.notifications import clean_notifications, gold_from_silver
from civiclake.plans.population import population_dimension

#: Columns whose values may be a known label in another case or without accents, and those labels.
LABELLED = ["cs_raca", "local_ocor", "out_vezes", *V.VIOLENCE_FLAGS]
LABELS = ["Branca", "Preta", "Parda", "Amarela", "Indígena", "Residencia", "Sim", "Não", "Ignorado"]


def without_republished(notices: DataFrame) -> DataFrame:
    """Each record's rows from one file only: the one that landed last (ties: the last name).

    Repeats within that file stay, as they may be separate notifications. The file is chosen by an
    aggregate that is combined before rows move, however often a record occurs. Rows whose record
    surely occurs once stay where they are. A second run drops nothing.
    """
    flagged, may_repeat = repeat_flags(notices, V.NOTICE_FIELDS)
    single, repeated = (flagged.where(test).select(*notices.columns) for test in (~may_repeat, may_repeat))
    chosen = repeated.groupBy(*V.NOTICE_FIELDS).agg(F.max(F.struct("loaded_at", "src_file"))["src_file"].alias("src_file"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*V.NOTICE_FIELDS, "src_file"]]
    return single.union(repeated.alias("n").join(chosen.alias("c"), reduce(lambda a, b: a & b, same), "left_semi"))


def named_state(spelling: str) -> Column:
    """What follows the last ' - ' of a spelling, in upper case: a state's code, in spellings like 'City - SP'."""
    trimmed = F.regexp_replace(F.upper(spelling), r"(?U)\s+\z", "")
    return F.when(F.contains(trimmed, F.lit(" - ")), F.substring_index(trimmed, " - ", -1))


def home_state_cities(matches: DataFrame, population: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """(cidade_residencia, year, home_code, home_population) for the spellings that may mean a city of ``state``.

    A spelling that ends in another state's code, as in 'City - SP', means a city there.
    """
    usable = population.where((F.col("state_code") == state) & F.col("city_ibge_code").isNotNull() & F.col("estimated_population").isNotNull())
    home = population_dimension(usable).select(F.col("city_key").alias("match"), "year", F.col("city_ibge_code").alias("home_code"), F.col("estimated_population").alias("home_population"))
    others = population.select(F.upper("state_code").alias("suffix")).distinct().where(F.col("suffix") != state)
    spellings = matches.where("match is not null").select(F.col("id_mn_resi").alias("cidade_residencia"), "match")
    spellings = spellings.withColumn("suffix", named_state("cidade_residencia")).join(others, "suffix", "left_anti").drop("suffix")
    return spellings.join(home, "match").drop("match")


def with_home_state_cities(silver: DataFrame, home: DataFrame) -> DataFrame:
    """Silver with the home state's city where there is one, and whether that changed the code; one pass, all rows stay."""
    joined = silver.withColumn("year", F.year("data_notificacao")).join(home, ["cidade_residencia", "year"], "left")
    new = {"cod_ibge_cidade": "home_code", "populacao_estimada": "home_population"}
    columns = [F.coalesce(new[c], c).alias(c) if c in new else F.col(c) for c in V.SILVER_COLUMNS]
    return joined.select(*columns, F.coalesce(F.col("home_code") != F.col("cod_ibge_cidade"), F.lit(False)).alias("reassigned"))


def with_known_labels(notices: DataFrame) -> DataFrame:
    """Notifications with misspelt labels set right; other values stay. Labels that are right aren't looked up."""
    known = F.create_map(*(F.lit(x) for label in LABELS for x in (normalize_name_py(label), label)))
    return notices.withColumns({c: F.when(F.col(c).isin(LABELS), F.col(c)).otherwise(F.coalesce(F.try_element_at(known, normalize_name(F.col(c))), c)) for c in LABELLED})


def corrected_cities(matches: DataFrame, population: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """(cidade_residencia, cod_ibge_cidade, estimates) for every spelling whose city can be told.

    A typed code means its city. A name means the city in the other state that the spelling names, else
    in ``state``, else in any. `estimates` holds the city's population by year.
    """
    spellings = matches.select(F.col("id_mn_resi").alias("cidade_residencia"), "match", typed_code("id_mn_resi").alias("city_code"))
    coded = spellings.join(cities_by_code(coded_population(population)), "city_code").select("cidade_residencia", "city_ibge_code")

    places = population.where("city_ibge_code is not null").groupBy(normalize_name(F.col("city")).alias("match"), F.upper("state_code").alias("place"))
    places = places.agg(F.min(F.struct("ord", "city_ibge_code")).alias("first"))
    named = spellings.where("city_code is null").withColumn("other", named_state("cidade_residencia")).join(places, "match")
    preference = F.when((F.col("place") == F.col("other")) & (F.col("place") != state), 0).when(F.col("place") == state, 1).otherwise(2)
    named = named.groupBy("cidade_residencia").agg(F.min(F.struct(preference, "first"))["first"]["city_ibge_code"].alias("city_ibge_code"))

    usable = population.where("city_ibge_code is not null and estimated_population is not null")
    estimate = F.struct(F.col("year").cast("int").alias("year"), "ord", "estimated_population")
    estimates = usable.groupBy("city_ibge_code").agg(F.collect_list(estimate).alias("estimates"))
    return coded.union(named).join(estimates, "city_ibge_code").withColumnRenamed("city_ibge_code", "cod_ibge_cidade")


def corrected_gold(notices: DataFrame, matches: DataFrame, population: DataFrame) -> DataFrame:
    """Gold from records counted once, with labels, codes and cities set right and the nearest year's population.

    The notifications meet one small table, by spelling; the year is chosen in the row. That table is
    stored first, so that its size is known and the notifications needn't move to meet it.
    """
    clean = clean_notifications(with_known_labels(without_republished(notices))).where("data_notificacao is not null and idade is not null")
    silver = clean.join(materialize(corrected_cities(matches, population)), "cidade_residencia")
    distance = lambda e: F.struct(F.abs(e["year"] - F.year("data_notificacao")).alias("years"), e["year"], e["ord"], e["estimated_population"].alias("people"))
    return gold_from_silver(silver.withColumn("populacao_estimada", F.array_min(F.transform("estimates", distance))["people"]))
