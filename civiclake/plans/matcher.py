"""A learned city matcher for spellings the score-90 rule leaves unmatched.

Spellings the rule does match are the training data: every candidate population name of
such a spelling is a pair labelled 1 when it is the rule's match and 0 otherwise. Pair
features (LCS ratio, sorted-token and token-set ratios, length ratio, shared prefix,
bigram Jaccard, containment) feed a gradient-boosted tree classifier. Unmatched spellings
then take their most probable candidate when its probability reaches 0.5. Top-1 accuracy
on held-out matched spellings, those without any candidate included, is saved with the model.

Candidates are population names sharing one of the spelling's rarest bigrams among those that
population names have, with a length ratio of at most 2; they are generated by joins, never by pairing
every spelling with every name.
"""

from __future__ import annotations

import sys
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.window import Window

from civiclake.functions.similarity import ratio, sorted_tokens, token_set_ratio
from civiclake.operators.materialize import materialize

#: Bigrams of a spelling that are looked up; a swapped or lost letter spoils two or three of them.
PROBES = 5
FEATURES = ["f_ratio", "f_sort", "f_set", "f_len", "f_prefix", "f_jaccard", "f_contains"]
FEATURE_SCHEMA = StructType([StructField(f, DoubleType()) for f in FEATURES])


def _bigrams(s: str) -> set[str]:
    return {s[i:i + 2] for i in range(len(s) - 1)} or {s}


def pair_features(a: str, b: str) -> tuple[float, ...]:
    """Similarity features of two normalized names, each in [0, 1]."""
    short, long_ = sorted((len(a), len(b)))
    prefix = 0
    for x, y in zip(a, b):
        if x != y:
            break
        prefix += 1
    ga, gb = _bigrams(a), _bigrams(b)
    return (
        ratio(a, b) / 100.0,
        ratio(sorted_tokens(a), sorted_tokens(b)) / 100.0,
        token_set_ratio(a, b) / 100.0,
        short / long_ if long_ else 0.0,
        prefix / short if short else 0.0,
        len(ga & gb) / len(ga | gb),
        1.0 if (a in b or b in a) else 0.0,
    )


# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(FEATURE_SCHEMA)
def _features_udf(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([pair_features(x, y) for x, y in zip(a, b)], columns=FEATURES)


def _grams(names: DataFrame, name: str) -> DataFrame:
    """Each name with its distinct bigrams."""
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda i: F.substring(F.col(name), i, 2)))
    return names.where(F.length(name) > 1).select(name, F.explode(grams).alias("g"))


def candidate_pairs(keys: DataFrame, choices: DataFrame) -> DataFrame:
    """(key, choice) pairs that share one of the key's rarest known bigrams, length ratio <= 2.

    Only bigrams found in population names count, so a typo's own bigrams don't use up the
    places; ``PROBES`` of them are looked up for each key.
    """
    known = _grams(choices.select("choice").distinct(), "choice")
    rank = Window.partitionBy("key").orderBy("names", "g")
    probes = _grams(keys.select(F.col("city_key").alias("key")).distinct(), "key").join(known.groupBy("g").agg(F.count("*").alias("names")), "g")
    probes = probes.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= PROBES)
    close = F.greatest(F.length("key"), F.length("choice")) <= F.least(F.length("key"), F.length("choice")) * 2
    return probes.join(known, "g").where(close).select("key", "choice").distinct()


def learned_city_matcher(spark: SparkSession, matches: DataFrame, choices: DataFrame, model_dir: str, seed: int = 11) -> DataFrame:
    """Learned matches for the spellings the rule leaves unmatched.

    ``matches`` is the rule's table (id_mn_resi, city_key, match, score); ``choices`` the
    population names (choice). Output: id_mn_resi, city_key, learned_match, probability
    (NULL match when no candidate reaches 0.5).
    """
    keyed = matches.select("city_key", "match").distinct().transform(materialize)
    pairs = candidate_pairs(keyed, choices).withColumn("f", _features_udf(F.col("key"), F.col("choice")))
    pairs = pairs.select("key", "choice", *[F.col(f"f.{f}").alias(f) for f in FEATURES]).transform(materialize)
    labelled = pairs.join(keyed.where(F.col("match").isNotNull()).withColumnRenamed("city_key", "key"), "key")
    labelled = labelled.withColumn("label", (F.col("choice") == F.col("match")).cast("double"))
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(5)))
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed)
    model = Pipeline(stages=[asm, gbt]).fit(labelled.where(F.col("fold") != 0))
    prob = vector_to_array(F.col("probability"))[1]

    def best(df: DataFrame) -> DataFrame:
        scored = model.transform(df).withColumn("p", prob)
        w = Window.partitionBy("key").orderBy(F.desc("p"), F.asc("choice"))
        return scored.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)

    held = best(labelled.where(F.col("fold") == 0))
    right = held.where(F.col("choice") == F.col("match")).count()
    asked = keyed.where(F.col("match").isNotNull() & (F.pmod(F.xxhash64("city_key"), F.lit(5)) == 0)).count()
    model.write().overwrite().save(f"{model_dir}/model")
    spark.createDataFrame(
        [(datetime.now(timezone.utc).isoformat(), right / max(1, asked), asked)],
        "trained_at string, held_out_top1_accuracy double, held_out_keys long",
    ).coalesce(1).write.mode("overwrite").json(f"{model_dir}/quality")

    unmatched_keys = keyed.where(F.col("match").isNull()).select(F.col("city_key").alias("key"))
    top = best(pairs.join(unmatched_keys, "key", "left_semi")).select(
        "key", F.when(F.col("p") >= 0.5, F.col("choice")).alias("learned_match"), F.col("p").alias("probability")
    )
    out = matches.where(F.col("match").isNull()).select("id_mn_resi", "city_key")
    return out.join(top.withColumnRenamed("key", "city_key"), "city_key", "left").select(
        "id_mn_resi", "city_key", "learned_match", "probability"
    )
