import corpus_pipeline
from civiclake.llm import mixing
from civiclake.operators.materialize import materialize


def test_tokens_keep_the_order_of_the_mixture_over_several_files(spark):
    """Made-up documents, the longest in the middle, so that the files differ in size."""
    rows = [(i, f"text {i} " * (1 + 40 * (150 < i < 250)), "en", "abc"[i % 7 % 3]) for i in range(400)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    wanted = [r.doc_id for r in mixing.mix_sources(docs).orderBy("slot", "place").collect()]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "30")
    try:
        mixed = materialize(corpus_pipeline.mixed_sources(spark, docs, ""))
    finally:
        spark.conf.set(name, before)
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(mixed.inputFiles()) > 4
    found = materialize(corpus_pipeline.tokens(spark, mixed, ""))
    assert [r.doc_id for r in found.orderBy("position").collect()] == wanted
