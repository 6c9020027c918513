"""City names: join keys, the approximate match to the population table, and name reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.functions.text import normalize_name
from civiclake.operators.components import connected_components
from civiclake.operators.fuzzy import best_match, similarity_join
from civiclake.operators.materialize import materialize


def normalize_city_names(notices: DataFrame, population: DataFrame) -> DataFrame:
    """Join key of every distinct raw city spelling of both tables: (source, raw, city_key)."""
    a = notices.select(F.lit("notices").alias("source"), F.col("id_mn_resi").alias("raw"))
    b = population.select(F.lit("city_population").alias("source"), F.col("city").alias("raw"))
    raw = a.unionByName(b).where(F.col("raw").isNotNull()).distinct()
    return raw.withColumn("city_key", normalize_name(F.col("raw")))


def notice_city_keys(notices: DataFrame) -> DataFrame:
    """Distinct non-NULL notification spellings with their key: (id_mn_resi, city_key)."""
    raw = notices.select("id_mn_resi").where(F.col("id_mn_resi").isNotNull()).distinct()
    return raw.withColumn("city_key", normalize_name(F.col("id_mn_resi")))


def population_choices(population: DataFrame) -> DataFrame:
    """Distinct normalized population names, each ranked by its smallest ord: (choice, rank)."""
    return (
        population.select(normalize_name(F.col("city")).alias("choice"), "ord")
        .groupBy("choice")
        .agg(F.min("ord").alias("rank"))
    )


def match_city_names(notices: DataFrame, population: DataFrame, cutoff: float = V.MATCH_CUTOFF) -> DataFrame:
    """Best population name for each distinct notification spelling.

    Columns: id_mn_resi, city_key, match, score. The match is the highest-scoring
    normalized population name with a score of at least ``cutoff``, ties going to the
    name published first; match and score are NULL when no name qualifies. Scoring runs
    once per distinct key, not per notification row.
    """
    keys = notice_city_keys(notices).transform(materialize)
    best = best_match(keys, "city_key", population_choices(population), "choice", "rank", cutoff)
    return keys.join(best.withColumnRenamed("key", "city_key"), "city_key", "left").select(
        "id_mn_resi", "city_key", "match", "score"
    )


def similar_name_pairs(notices: DataFrame, population: DataFrame, cutoff: float = V.MATCH_CUTOFF, exact: bool = True) -> DataFrame:
    """Every (notification key, population key) pair scoring at least ``cutoff``.

    With ``exact=False`` the similarity join skips its sorted-token probes: faster, may
    miss a few token-order pairs, never returns a false pair.
    """
    keys = notice_city_keys(notices).select("city_key")
    choices = population_choices(population).select("choice")
    variants = (0, 1, 2) if exact else (0,)
    pairs = similarity_join(keys, "city_key", choices, "choice", cutoff, variants=variants)
    return pairs.select(F.col("left").alias("city_key"), F.col("right").alias("choice_key"), "score")


def unmatched_city_spellings(notices: DataFrame, matches: DataFrame) -> DataFrame:
    """Spellings without a match and how many notification rows carry each."""
    unmatched = matches.where(F.col("match").isNull()).select("id_mn_resi", "city_key")
    counts = notices.where(F.col("id_mn_resi").isNotNull()).groupBy("id_mn_resi").agg(F.count(F.lit(1)).alias("notice_rows"))
    return unmatched.join(counts, "id_mn_resi", "left").select(
        "id_mn_resi", "city_key", F.coalesce("notice_rows", F.lit(0)).alias("notice_rows")
    )


def city_spelling_variants(notices: DataFrame, matches: DataFrame) -> DataFrame:
    """Per matched population name: the raw spellings resolved to it, their count,
    the notification rows they carry and the lowest score among them."""
    counts = notices.where(F.col("id_mn_resi").isNotNull()).groupBy("id_mn_resi").agg(F.count(F.lit(1)).alias("rows"))
    m = matches.where(F.col("match").isNotNull()).join(counts, "id_mn_resi", "left")
    return m.groupBy("match").agg(
        F.array_sort(F.collect_list("id_mn_resi")).alias("spellings"),
        F.count(F.lit(1)).alias("spelling_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("notice_rows"),
        F.min("score").alias("min_score"),
    )


def name_variant_clusters(notices: DataFrame, population: DataFrame, cutoff: float = V.MATCH_CUTOFF) -> DataFrame:
    """Connected components of the similarity graph over all city keys of both tables.

    Each key's cluster is the smallest key of its component; isolated keys are their own.
    """
    a = notices.select(normalize_name(F.col("id_mn_resi")).alias("k"))
    b = population.select(normalize_name(F.col("city")).alias("k"))
    vertices = a.unionByName(b).where(F.col("k").isNotNull() & (F.length("k") > 0)).distinct()
    edges = similarity_join(vertices, "k", vertices, "k", cutoff).where(F.col("left") != F.col("right"))
    comp = connected_components(vertices.withColumnRenamed("k", "id"), edges.select(F.col("left").alias("src"), F.col("right").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("city_key"), F.col("component").alias("cluster"), "cluster_size"
    )
