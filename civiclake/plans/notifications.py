"""Silver and gold notification layers, their rejects and their cleaning rules.

Silver keeps a notification when it names a city, all four violence flags are known, the
date and age parse, its city spelling matches a population name at score 90 or more, and
the population table has a row for that name and the notification year with a code and a
population. Gold recodes silver into reporting categories. Both are single lazy plans:
filters are written on the raw columns so they reach the Parquet scan, and the fact rows
join one small resolved table (spelling, year) -> (code, population) exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.functions.parse import parse_date_strict, parse_int_lenient
from civiclake.functions.recode import age_band, place_label, race_group, repeat_label
from civiclake.plans.names import match_city_names
from civiclake.plans.population import population_dimension


def _flag_known(name: str) -> F.Column:
    return F.col(name).isNotNull() & (F.col(name) != F.lit(V.UNKNOWN))


def keeps_city_and_flags() -> F.Column:
    """Row test of the first two cleaning rules: a city is given and no flag is unknown."""
    return reduce(lambda a, b: a & b, [_flag_known(f) for f in V.VIOLENCE_FLAGS], F.col("id_mn_resi").isNotNull())


def _filled(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(V.UNKNOWN))


def clean_columns() -> list[F.Column]:
    """Typed and renamed cleaning columns: date and age parsed, other NULLs filled."""
    out = []
    for src, dst in V.SILVER_NAMES.items():
        if src == "dt_notific":
            out.append(parse_date_strict(_filled(src)).alias(dst))
        elif src == "nu_idade_n":
            out.append(parse_int_lenient(_filled(src)).alias(dst))
        elif src == "id_mn_resi":
            out.append(F.col(src).alias(dst))
        else:
            out.append(_filled(src).alias(dst))
    return out


def clean_notifications(notices: DataFrame) -> DataFrame:
    """Silver's cleaning rules alone: city and flag filters, fills, typed date and age, renames.

    Unreadable dates and ages stay NULL here; repeated rows all stay.
    """
    return notices.where(keeps_city_and_flags()).select(*clean_columns())


def resolved_cities(notices: DataFrame, population: DataFrame) -> DataFrame:
    """(id_mn_resi, year) -> (cod_ibge_cidade, populacao_estimada) for every spelling with a
    match and a usable population row; the small side of the silver join."""
    matches = match_city_names(notices, population).where(F.col("match").isNotNull())
    dim = population_dimension(population).where(
        F.col("city_ibge_code").isNotNull() & F.col("estimated_population").isNotNull()
    )
    return matches.join(dim, matches.match == dim.city_key).select(
        "id_mn_resi",
        F.col("year").alias("ano"),
        F.col("city_ibge_code").alias("cod_ibge_cidade"),
        F.col("estimated_population").alias("populacao_estimada"),
    )


def build_silver(notices: DataFrame, population: DataFrame) -> DataFrame:
    """Silver notifications: cleaned rows resolved to a city code and that year's population."""
    clean = clean_notifications(notices).where(
        F.col("data_notificacao").isNotNull() & F.col("idade").isNotNull()
    )
    resolved = resolved_cities(notices, population)
    joined = clean.join(
        resolved,
        (clean.cidade_residencia == resolved.id_mn_resi) & (F.year(clean.data_notificacao) == resolved.ano),
    )
    return joined.select(*V.SILVER_COLUMNS)


def gold_from_silver(silver: DataFrame) -> DataFrame:
    """Gold recodes of silver rows, one gold row per silver row."""
    return silver.select(
        "data_notificacao",
        race_group(F.col("raca_cor")).alias("raca_cor"),
        "cidade_residencia",
        "cod_ibge_cidade",
        place_label(F.col("local_ocorrencia")).alias("local_ocorrencia"),
        repeat_label(F.col("aconteceu_outras_vezes")).alias("aconteceu_outras_vezes"),
        "lesao_autoprovocada",
        "violencia_fisica",
        "violencia_psicologica",
        "violencia_sexual",
        "numero_envolvidos",
        "sexo_autor",
        "orientacao_sexual",
        "identidade_genero",
        "populacao_estimada",
        age_band(F.col("idade")).alias("faixa_etaria"),
    )


def build_gold(notices: DataFrame, population: DataFrame) -> DataFrame:
    return gold_from_silver(build_silver(notices, population))


REJECT_REASONS = ["no_city", "unknown_flag", "bad_date", "bad_age", "no_match", "no_population"]


def annotated_notices(notices: DataFrame, population: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Every notification row with its parsed date and age, match, population row and the
    first silver rule it fails (``reason``, NULL when silver keeps it).

    ``matches`` may pass a precomputed city match table (see :func:`match_city_names`).
    """
    if matches is None:
        matches = match_city_names(notices, population)
    matches = matches.select("id_mn_resi", "match")
    dim = population_dimension(population).select(
        F.col("city_key").alias("match"),
        F.col("year").alias("notification_year"),
        "city_ibge_code",
        "estimated_population",
        F.lit(True).alias("has_dim_row"),
    )
    base = notices.select(
        "*",
        parse_date_strict(_filled("dt_notific")).alias("data_notificacao"),
        parse_int_lenient(_filled("nu_idade_n")).alias("idade"),
    ).withColumn("notification_year", F.year("data_notificacao"))
    with_match = base.join(matches, "id_mn_resi", "left")
    full = with_match.join(dim, ["match", "notification_year"], "left")
    flags_known = reduce(lambda a, b: a & b, [_flag_known(f) for f in V.VIOLENCE_FLAGS])
    reason = (
        F.when(F.col("id_mn_resi").isNull(), "no_city")
        .when(~flags_known, "unknown_flag")
        .when(F.col("data_notificacao").isNull(), "bad_date")
        .when(F.col("idade").isNull(), "bad_age")
        .when(F.col("match").isNull(), "no_match")
        .when(
            F.col("has_dim_row").isNull()
            | F.col("city_ibge_code").isNull()
            | F.col("estimated_population").isNull(),
            "no_population",
        )
    )
    return full.withColumn("reason", reason)


def silver_from_annotated(annotated: DataFrame) -> DataFrame:
    """Silver rows out of annotated rows: the kept ones, with silver's columns.

    What kept rows must have is asked of each column too: Spark can't see it in ``reason``, and so
    drops most rejected rows before the joins behind ``annotated`` rather than after.
    """
    needed = ["data_notificacao", "idade", "match", "city_ibge_code", "estimated_population"]
    kept = annotated.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed], F.col("reason").isNull() & keeps_city_and_flags()))
    cols = []
    for src, dst in V.SILVER_NAMES.items():
        if src in ("dt_notific", "nu_idade_n"):
            cols.append(F.col(dst))
        elif src in ("id_mn_resi", *V.VIOLENCE_FLAGS):
            cols.append(F.col(src).alias(dst))
        else:
            cols.append(_filled(src).alias(dst))
    cols.insert(4, F.col("city_ibge_code").alias("cod_ibge_cidade"))
    cols.append(F.col("estimated_population").alias("populacao_estimada"))
    return kept.select(*cols)


def rejected_from_annotated(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """Rejected rows out of annotated rows: the given source columns and the reason."""
    return annotated.where(F.col("reason").isNotNull()).select(*columns, "reason")


def validation_from_annotated(annotated: DataFrame) -> DataFrame:
    """Per source file: total rows, rows silver keeps and rows dropped per reason."""
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("reason").isNull()).alias("kept_rows")]
    aggs += [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return annotated.groupBy("src_file").agg(*aggs)


def attach_from_annotated(annotated: DataFrame) -> DataFrame:
    """Every notification row, repeats included, with its match and that year's population row."""
    return annotated.select(
        "id_mn_resi",
        "dt_notific",
        "src_file",
        "loaded_at",
        "match",
        "notification_year",
        "city_ibge_code",
        "estimated_population",
    )


def quarantine_rejected(notices: DataFrame, population: DataFrame) -> DataFrame:
    """Every notification row silver drops, unchanged, with the first rule it fails."""
    return rejected_from_annotated(annotated_notices(notices, population), list(notices.columns))


def validation_report(notices: DataFrame, population: DataFrame) -> DataFrame:
    """Per source file: total rows, rows silver keeps and rows dropped per reason."""
    return validation_from_annotated(annotated_notices(notices, population))


def attach_city_population(notices: DataFrame, population: DataFrame) -> DataFrame:
    """Every notification row, repeats included, with its match and that year's population row."""
    return attach_from_annotated(annotated_notices(notices, population))
