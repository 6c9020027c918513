import gzip
import glob
import itertools
import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civiclake.llm import mixing, sharding, token_shards, warc
from civiclake.llm.bpe import default_file


def test_hilbert_neighbours_touch(spark):
    cells = spark.createDataFrame([*itertools.product(range(8), repeat=3)], "x int, y int, z int")
    rows = cells.withColumn("place", sharding.hilbert_index([F.col(c) for c in "xyz"], 3)).orderBy("place").toPandas()
    assert rows.place.tolist() == list(range(512))
    assert (np.abs(np.diff(rows[["x", "y", "z"]].to_numpy(), axis=0)).sum(1) == 1).all()


def test_shards_hold_all_rows_evenly(odd_documents):
    rows = sharding.assign_shards(odd_documents, shards=4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == 9 and sorted(map(len, slots)) == [2, 2, 2, 3]
    assert all(s == list(range(len(s))) for s in slots)
    assert sharding.assign_shards(odd_documents.limit(0)).count() == 0


def test_every_source_stays_within_a_block_of_its_share():
    quota = mixing.quotas({"a": 0.5, "b": 0.3, **{f"s{i}": 0.01 for i in range(20)}}, 1024)
    order = [row[0] for row in mixing.one_period(quota)]
    assert sum(quota.values()) == len(order) == 1024
    for source, n in quota.items():
        done = np.cumsum([s == source for s in order])
        assert (np.abs(done - np.arange(1, 1025) * n / 1024) < 1).all()


def test_mixture_keeps_every_row(odd_documents):
    mixed = mixing.mix_sources(odd_documents, {"a": 3, "b": 1}, block_rows=2)
    assert mixed.count() == 9 and mixed.select("slot", "place").distinct().count() == 9
    assert mixing.in_mixed_order(mixing.mix_sources(odd_documents.limit(0))).count() == 0


def test_mixture_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], i, "x", i) for i in range(50)], "doc_id long, source string, _split long, of string, rank long")
    mixed = mixing.mix_sources(docs, block_rows=2)
    assert mixed.columns[:5] == docs.columns and sorted(mixed.select(*docs.columns).collect()) == sorted(docs.collect())


def test_permutation_and_its_inverse():
    for size in (1, 2, 3, 1000, 4097):
        slots = token_shards.permute(np.arange(size), size, 5)
        assert sorted(slots) == list(range(size))
        assert (token_shards.permute(slots, size, 5, back=True) == np.arange(size)).all()


def test_sequences_lie_at_their_places_and_reading_resumes(spark, odd_documents, scratch):
    rows = token_shards.training_order(odd_documents, length=64, rows_per_shard=100)
    index = token_shards.write_shards(rows, f"{scratch}/shards")
    back = token_shards.read_tokens(index, f"{scratch}/shards", 64).orderBy("slot").collect()
    assert [r.slot for r in back] == list(range(len(back)))
    assert all(r.offset == r.slot % 100 * 128 for r in back)
    assert sorted(map(tuple, back)) == sorted(map(tuple, rows.collect()))
    files = sorted(Path(f"{scratch}/shards").glob("*.tokens"))
    assert b"".join(f.read_bytes() for f in files) == b"".join(r.tokens for r in back)
    later = token_shards.read_tokens(index.where("slot >= 150"), f"{scratch}/shards", 64).orderBy("slot").collect()
    assert later == back[150:]


def test_shards_are_shuffled_in_parts(odd_documents, scratch, monkeypatch):
    rows, sizes = token_shards.training_order(odd_documents, length=64, rows_per_shard=10), []

    def stored(part, whole=token_shards.materialize):
        out = whole(part)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(token_shards, "materialize", stored)
    index = token_shards.write_shards(rows, f"{scratch}/parts")
    assert sum(sizes) == rows.count() == index.select("slot").distinct().count() and 2 * max(sizes) < sum(sizes)


def test_tokens_of_each_document_decode_to_its_text(odd_documents):
    """The ids of a document's sequences, in the order of their pieces, are its text and one end token."""
    coder = Tokenizer.from_file(default_file())
    pieces = {}
    for r in token_shards.training_order(odd_documents.dropDuplicates(["doc_id"]), length=16).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u2")[: r.n_tokens].tolist())
    for doc in odd_documents.dropDuplicates(["doc_id"]).collect():
        assert pieces[doc.doc_id] == [*coder.encode(doc.text or "", add_special_tokens=False).ids, 50256]


def test_no_documents_give_no_shards(odd_documents, scratch):
    index = token_shards.write_shards(token_shards.training_order(odd_documents.limit(0)), f"{scratch}/none")
    assert token_shards.read_tokens(index, f"{scratch}/none").count() == 0


def test_text_of_broken_pages():
    """Made-up pages with markup that is never closed, and texts that look like markup."""
    pages = {
        "<p>a<!-- b --> c<p": "a c<p",
        "1 < 2 <b>and</b> 3 > 2": "1 < 2 and 3 > 2",
        "<head><title>t</title><script>'</head>'</script></head>x<style>y": "xy",
        "<head>never closed <p>text": "never closed\ntext",
        "<script>a</script ><SCRIPT>b</SCRIPT>c<script>d": "cd",
        "<!-- open <i>x</i> &lt;p&gt;": "x <p>",
        "": "",
    }
    assert {page: warc.plain_text(page) for page in pages} == pages
    assert warc.page_title("<TITLE a='b'>x &amp; y</title >") == "x & y" and warc.page_title("<title>x") == ""


def test_time_grows_with_the_page_only():
    for unit in ("<script ", "<!--", "<title ", "</script ", "<head>", "<", "<p>"):
        page, start = unit * (4_000_000 // len(unit)), time.process_time()
        warc.plain_text(page), warc.page_title(page)
        assert time.process_time() - start < 20


def test_derived_records_refer_to_their_response(spark, scratch):
    page = "<html><head><title>A &amp; b</title><style>p{}</style></head><body><p>One<br>two &lt;b&gt;</p><script>'</p>'</script></body></html>"
    rows = [("<urn:uuid:1>", "http://a.example", "2024-01-01T00:00:00Z", None, page, {"Content-Type": "text/html"}), (None,) * 6]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, payload string, headers map<string,string>")
    found = warc.derive_records(responses)
    first = [r for r in found.collect() if r.refers_to]
    assert [r.record_type for r in first] == ["metadata", "conversion"]
    assert first[1].record.endswith("\r\n\r\nOne\ntwo <b>\r\n\r\n") and first[1].content_length == 11
    assert f"source-payload-digest: {warc.digest(page.encode())}" in first[0].record and "title: A & b" in first[0].record
    warc.write_warc(found, f"{scratch}/warc")
    written = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{scratch}/warc/*.gz")))
    assert written == "".join(r.record for r in found.collect()).encode()
