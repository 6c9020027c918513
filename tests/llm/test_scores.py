import os
import re
from collections import Counter

import pytest

from civiclake.llm import language, quality, queries, repetition


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quality_on_held_out_labels(spark, tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in queries.quality_scores(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 100 and sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) > 0.95


def test_languages_on_held_out_documents(spark, tables):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").where("text is not null").collect()}
    rows = [r for r in queries.languages(spark, tables).collect() if r.held_out and known.get(r.doc_id)]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) / len(rows) > 0.98


def test_models_take_odd_and_empty_documents(odd_documents):
    model = language.train(odd_documents, rows_per_language=10, epochs=1)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd_documents, model).collect()}
    assert [i for i, x in found.items() if x == "und"] == [3, 4, 5]
    nothing = language.train(odd_documents.limit(0))
    assert {r.lang_pred for r in language.identify(odd_documents, nothing).collect()} == {"und"}
    for docs in (odd_documents, odd_documents.limit(0)):
        scorer = quality.train(docs.withColumnRenamed("score", "quality"), epochs=1)
        assert all(0 <= r.score <= 1 for r in quality.score(odd_documents, scorer).collect())


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_repetition_counts_equal_plain_python(spark, tables, odd_documents):
    for docs in (odd_documents, spark.read.parquet(f"{tables}/documents.parquet")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in repetition.repetition_rules(docs).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_repeated_lines_and_passages_are_not_kept(spark):
    fresh = lambda k, n: " ".join(f"{k}{i}" for i in range(n))
    texts = [fresh("a", 200), "\n".join([fresh("b", 60)] + [fresh("c", 12)] * 4), " ".join([fresh("d", 80), fresh("e", 40), fresh("f", 30), fresh("e", 40)])]
    kept = repetition.repetition_rules(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.kept for r in sorted(kept)] == [True, False, False]
