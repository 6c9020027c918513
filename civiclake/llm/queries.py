"""The corpus operators over the table `documents`, with their production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import bpe, language, mixing, ngram_join, quality, repetition, sharding, token_shards, url_filter, vector_codes
from civiclake.operators.materialize import materialize
from civiclake.session import fresh_workspace


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(spark: SparkSession, sf_dir: str) -> quality.Model:
    """Trained on the labelled documents outside the held-out third."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(fold(3) != 1)
    return quality.train(quality.labelled(_documents(spark, sf_dir).select("doc_id", "text", "n_chars"), labels))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and whether its label was held out from training."""
    scores = quality.score(_documents(spark, sf_dir), quality_model(spark, sf_dir))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model(spark: SparkSession, sf_dir: str) -> language.Model:
    """Trained on the documents outside the held-out quarter."""
    return language.train(_documents(spark, sf_dir).where(fold(4) != 2))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language, its score, and whether it was held out from training."""
    found = language.identify(_documents(spark, sf_dir), language_model(spark, sf_dir))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's repetition counts and verdict."""
    return repetition.repetition_rules(_documents(spark, sf_dir))


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences in training order, written to shards and read back from their places there."""
    folder = fresh_workspace(spark, "training_order")
    return token_shards.read_tokens(token_shards.write_shards(token_shards.training_order(_documents(spark, sf_dir)), folder), folder)


def shard_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and its place there; the shards' row counts differ by one at most."""
    placed = sharding.assign_shards(_documents(spark, sf_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "cell")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    both = bpe.round_trip(_documents(spark, sf_dir))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's slot in the mixture of all sources."""
    return mixing.mix_sources(_documents(spark, sf_dir).select("doc_id", "source"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's n-gram set size and group of near duplicates."""
    return ngram_join.near_duplicates(_documents(spark, sf_dir))


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every whole vector's code and error, its label's error, and a digest of the codebooks."""
    vectors = vector_codes.whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    books = vector_codes.train(vectors)
    coded = vector_codes.with_label_errors(materialize(vector_codes.encode(vectors, books)))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


#: What may be fetched from which hosts and folders; the longest fitting rule holds.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL may be fetched, and the rule that says so, if any."""
    urls = url_filter.decided(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)
    found = url_filter.judge(urls, URL_RULES, url_filter.train(urls, URL_RULES))
    return found.select(F.col("key").alias("page_id"), "host", "path", "rule", "verdict", "score")
