"""The population dimension and its data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake.functions.parse import cast_int_strict
from civiclake.functions.text import normalize_name

FIRST_YEAR, LAST_YEAR = 2011, 2023


def with_int_year(population: DataFrame) -> DataFrame:
    """Population rows with ``year`` as int; a non-integer year fails the job, naming the value."""
    return population.withColumn("year", cast_int_strict(F.col("year"), "city_population year"))


def population_dimension(population: DataFrame) -> DataFrame:
    """One row per (normalized city, year): code, population and ord of the lowest-ord row.

    Columns: city_key, year, city_ibge_code, estimated_population, ord, group_rows.
    NULLs of the first row are kept even if a later row has values; cities of different
    states that share a name collapse into one, so callers can filter by state first.
    The aggregate keeps the first row with ``min(struct(ord, ...))``: a hash aggregate with
    map-side partial aggregation, no sort, so a hot name does not pile up in one task.
    """
    rows = with_int_year(population).select(
        normalize_name(F.col("city")).alias("city_key"),
        "year",
        "ord",
        "city_ibge_code",
        "estimated_population",
    )
    grouped = rows.groupBy("city_key", "year").agg(
        F.min(F.struct("ord", "city_ibge_code", "estimated_population")).alias("first"),
        F.count(F.lit(1)).alias("group_rows"),
    )
    return grouped.select(
        "city_key",
        "year",
        F.col("first.city_ibge_code").alias("city_ibge_code"),
        F.col("first.estimated_population").alias("estimated_population"),
        F.col("first.ord").alias("ord"),
        "group_rows",
    )


def population_coverage_report(population: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per state and year: cities, cities with a population, first-row-NULL cities, duplicated cities.

    Cities are a state's distinct non-NULL codes over all years; every year of the range gets
    a row, zero-filled.
    """
    rows = with_int_year(population)
    per_city_year = (
        rows.where(F.col("city_ibge_code").isNotNull())
        .groupBy("state_code", "city_ibge_code", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("ord", "estimated_population")).alias("first"),
            F.max(F.col("estimated_population").isNotNull()).alias("any_pop"),
        )
    )
    per_state_year = per_city_year.groupBy("state_code", "year").agg(
        F.sum(F.col("any_pop").cast("long")).alias("with_population"),
        F.sum((F.col("first.estimated_population").isNull() & F.col("any_pop")).cast("long")).alias("first_row_null"),
        F.sum((F.col("n") > 1).cast("long")).alias("duplicated"),
    )
    cities = (
        rows.groupBy("state_code")
        .agg(F.count_distinct("city_ibge_code").alias("cities"))
    )
    grid = cities.select("state_code", "cities", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    out = grid.join(per_state_year, ["state_code", "year"], "left")
    return out.select(
        "state_code",
        "year",
        F.col("cities").cast("long").alias("cities"),
        F.coalesce("with_population", F.lit(0)).cast("long").alias("with_population"),
        F.coalesce("first_row_null", F.lit(0)).cast("long").alias("first_row_null"),
        F.coalesce("duplicated", F.lit(0)).cast("long").alias("duplicated"),
    )


def impute_missing_population(population: DataFrame) -> DataFrame:
    """Each code's yearly population from its first to its last known year, gaps filled
    by the straight line between the nearest known years, rounded half away from zero."""
    known = (
        with_int_year(population)
        .where(F.col("city_ibge_code").isNotNull() & F.col("estimated_population").isNotNull())
        .groupBy("city_ibge_code", "year")
        .agg(F.min(F.struct("ord", "estimated_population")).alias("first"))
        .select("city_ibge_code", "year", F.col("first.estimated_population").alias("pop"))
    )
    span = known.groupBy("city_ibge_code").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.select("city_ibge_code", F.explode(F.sequence("lo", "hi")).alias("year"))
    series = years.join(known, ["city_ibge_code", "year"], "left").withColumn(
        "known_year", F.when(F.col("pop").isNotNull(), F.col("year"))
    )
    before = Window.partitionBy("city_ibge_code").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("city_ibge_code").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    series = (
        series.withColumn("py", F.last("known_year", ignorenulls=True).over(before))
        .withColumn("pp", F.last("pop", ignorenulls=True).over(before))
        .withColumn("ny", F.first("known_year", ignorenulls=True).over(after))
        .withColumn("np", F.first("pop", ignorenulls=True).over(after))
    )
    num = (
        F.col("pp").cast("decimal(38,0)") * (F.col("ny") - F.col("year"))
        + F.col("np").cast("decimal(38,0)") * (F.col("year") - F.col("py"))
    )
    interpolated = F.round(num / (F.col("ny") - F.col("py")), 0).cast("long")
    return series.select(
        "city_ibge_code",
        "year",
        F.when(F.col("pop").isNotNull(), F.col("pop")).otherwise(interpolated).alias("estimated_population"),
        F.col("pop").isNull().alias("imputed"),
    )


def ambiguous_population_names(population: DataFrame) -> DataFrame:
    """Normalized names standing for two or more distinct codes, with their states and
    the code of the lowest-ord row (the one silver's first-row rule picks)."""
    rows = population.select(normalize_name(F.col("city")).alias("city_key"), "city_ibge_code", "state_code", "ord")
    g = rows.groupBy("city_key").agg(
        F.array_sort(F.collect_set("city_ibge_code")).alias("codes"),
        F.array_sort(F.collect_set("state_code")).alias("states"),
        F.min(F.struct("ord", "city_ibge_code")).alias("first"),
    )
    return g.where(F.size("codes") >= 2).select(
        "city_key", "codes", "states", F.col("first.city_ibge_code").alias("first_code")
    )
