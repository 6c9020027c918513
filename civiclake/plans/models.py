"""Learned models over the gold layer and the municipality table (Spark ML)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import vocabulary as V
from civiclake.operators.materialize import materialize

REPEAT_CATEGORICAL = [
    "raca_cor", "local_ocorrencia", "lesao_autoprovocada", "violencia_fisica", "violencia_psicologica",
    "violencia_sexual", "numero_envolvidos", "sexo_autor", "orientacao_sexual", "identidade_genero", "faixa_etaria",
]
FOLDS = 3


def _repeat_pipeline() -> Pipeline:
    # One indexer for all columns counts their values in one pass over the rows.
    idx = StringIndexer(inputCols=REPEAT_CATEGORICAL, outputCols=[f"{c}_i" for c in REPEAT_CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in REPEAT_CATEGORICAL], outputCols=[f"{c}_v" for c in REPEAT_CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in REPEAT_CATEGORICAL] + ["year_f", "log_pop"], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, ohe, asm, lr])


def predict_repeat_violence(spark: SparkSession, gold: DataFrame, model_dir: str, folds: int = FOLDS) -> DataFrame:
    """Probability that violence had happened before, for every gold row.

    Rows with a known answer ('Reincidente' / 'Primeira vez') are the training data. Rows
    are split into ``folds`` folds by a hash of all gold columns, so identical rows share a
    fold; each fold is scored by a logistic regression trained on the labeled rows of the
    other folds (cross-fitting), so no labeled row is scored by a model that saw it. Each
    fold's model is saved under ``model_dir`` with its training date and held-out AUC.
    """
    repeat, first = V.REPEAT_LABELS["Sim"], V.REPEAT_LABELS["Não"]
    cols = list(gold.columns)
    data = gold.select(
        *cols,
        F.when(F.col("aconteceu_outras_vezes") == repeat, 1.0).when(F.col("aconteceu_outras_vezes") == first, 0.0).alias("label"),
        F.pmod(F.xxhash64(*cols), F.lit(folds)).cast("int").alias("fold"),
        F.year("data_notificacao").cast("double").alias("year_f"),
        F.log1p(F.col("populacao_estimada").cast("double")).alias("log_pop"),
    ).transform(materialize)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_repeat", labelCol="label", metricName="areaUnderROC")
    scored = []
    trained_at = datetime.now(timezone.utc).isoformat()
    for f in range(folds):
        train = data.where(F.col("label").isNotNull() & (F.col("fold") != f))
        model = _repeat_pipeline().fit(train)
        part = model.transform(data.where(F.col("fold") == f)).withColumn(
            "p_repeat", vector_to_array("probability")[1]
        )
        part = part.select(*cols, "label", "p_repeat").transform(materialize)
        held_out = part.where(F.col("label").isNotNull())
        auc = evaluator.evaluate(held_out) if held_out.limit(1).count() else None
        path = f"{model_dir}/fold={f}"
        model.write().overwrite().save(path)
        meta = spark.createDataFrame(
            [(f, trained_at, auc)], "fold int, trained_at string, held_out_auc double"
        )
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/quality")
        scored.append(part.select(*cols, "p_repeat"))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out


def model_quality(spark: SparkSession, model_dir: str) -> DataFrame:
    """Training date and held-out AUC of each saved fold model."""
    return spark.read.json(f"{model_dir}/fold=*/quality")


def cluster_municipalities(with_coords: DataFrame, population_by_code: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Regions of municipalities by position and notification rate (k-means on standardized
    latitude, longitude and rate per 100,000 inhabitants of the latest population)."""
    pts = with_coords.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = pts.join(population_by_code, "cod_ibge_cidade", "left")
    pts = pts.withColumn(
        "rate_per_100k", F.coalesce(F.col("notifications") * F.lit(100000.0) / F.col("population"), F.lit(0.0))
    )
    asm = VectorAssembler(inputCols=["latitude", "longitude", "rate_per_100k"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    n = pts.count()
    km = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[asm, scaler, km]).fit(pts)
    out = model.transform(pts)
    return out.select("cod_ibge_cidade", "latitude", "longitude", "notifications", "rate_per_100k", F.col("cluster").cast("int"))


def latest_population_by_code(silver: DataFrame) -> DataFrame:
    """Each city code's population in its latest year with notifications: (cod_ibge_cidade, population)."""
    g = silver.groupBy("cod_ibge_cidade").agg(
        F.max(F.struct(F.year("data_notificacao").alias("y"), F.col("populacao_estimada").alias("p"))).alias("l")
    )
    return g.select("cod_ibge_cidade", F.col("l.p").alias("population"))

