"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes it as Parquet to the
checkpoint folder and hands it on. `sf_dir` holds the tables `documents` and `labels`. Spark rereads
files in an order of its own, so the tokens come with their position in the mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import bpe, language, mixing, ngram_join, quality
from civiclake.llm.frames import whole
from civiclake.llm.queries import fold
from civiclake.operators.materialize import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier takes for good; it learns from the labelled ones outside the held-out third."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(fold(3) != 1)
    model = quality.train(quality.labelled(docs.select("doc_id", "text", "n_chars"), labels))
    rows = whole(docs).withColumn("n_chars", F.col("row.n_chars"))
    return quality.score(rows, model, "row").where("score >= 0.5").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents in a language that can be told; those without any letter go."""
    model = language.train(docs.where(fold(4) != 2))
    return language.identify(whole(docs), model, "row").where("accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of near duplicates; rows of one doc_id stay or go together."""
    copies = ngram_join.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts all documents in the order of the source mixture."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(*docs.columns)


def stored_position() -> Column:
    """A row's place in the order its table was written in: by task, by the task's files, and within the file."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
    return F.shiftleft(number(r"^part-(\d+)"), 43) + F.shiftleft(number(r"-c(\d+)\."), 31) + F.col("_metadata.row_index")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, and whether they decode to the very text; sort by `position` to read them in the order of the stored `docs`."""
    both = bpe.round_trip(whole(docs.withColumn("position", stored_position())), "row")
    exact = F.col("decoded") == F.coalesce("row.text", F.lit(""))
    return both.select("row.doc_id", "row.lang", "row.source", F.size("ids").alias("n_tokens"), exact.alias("exact"), "ids", "row.position")


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("source mixture", mixed_sources),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
