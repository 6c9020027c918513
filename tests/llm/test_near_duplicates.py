import random
import re
from pathlib import Path

import numpy as np

from civiclake.llm import band_join, minhash, ngram_join
from civiclake.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_copies():
    """Invented texts: one base with ever more changed words, unrelated ones, and some that share a passage."""
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage, texts = words(150), words(40), []
    for changes in [0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 8, 12] * 3:
        copy = base[:]
        for _ in range(changes):
            copy[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(60) + passage) for _ in range(20)] + ["a b", "A  b", "a b c", "", None]
    return [(i * 3, t) for i, t in enumerate(texts)]


def brute_force_components(docs):
    sets, component = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}
    alike = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in docs:
        for i, j in alike:
            component[i] = min(component[i], component[j])
    return sets, component


def test_components_equal_brute_force(spark):
    docs = made_up_copies()
    sets, component = brute_force_components(docs)
    found = ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def test_odd_and_empty_documents(spark, odd_documents):
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(odd_documents).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 1}
    assert ngram_join.near_duplicates(odd_documents.limit(0)).count() == 0


def test_fingerprints_estimate_the_similarity(spark):
    docs = spark.createDataFrame(made_up_copies(), "doc_id long, text string")
    pairs = docs.selectExpr("doc_id", "text", "first_value(text) over (order by doc_id) base")
    prints = minhash.add_fingerprint(minhash.add_fingerprint(pairs, "text", "a"), "base", "b").withColumn("near", minhash.likeness("a", "b")).collect()
    texts = dict(made_up_copies())
    for r in prints:
        a, b = shingles(texts[r.doc_id]), shingles(texts[0])
        assert abs(r.near - len(a & b) / len(a | b)) < 0.2
        assert texts[r.doc_id] != texts[0] or r.near == 1


def test_bands_find_verified_copies(spark):
    sets = {i: shingles(t) for i, t in made_up_copies()}
    found = band_join.near_copies(spark.createDataFrame(made_up_copies(), "doc_id long, text string")).collect()
    assert len(found) >= 10
    for r in found:
        a, b = sets[r.doc_id], sets[r.near_doc_id]
        assert r.jaccard == len(a & b) / len(a | b) >= 0.8


def test_band_groups_equal_brute_force(spark):
    """Twenty made-up versions under the threshold stand before the two equal originals and one close copy."""
    rng = random.Random(5)
    base = [f"v{rng.randrange(5000)}" for _ in range(200)]
    edited = lambda places: " ".join(f"x{rng.randrange(10**6)}" if i in places else w for i, w in enumerate(base))
    versions = [edited({33 * k + rng.randrange(28) for k in range(6)}) for _ in range(20)]
    versions += [" ".join(base), " ".join(base), edited({100})]
    docs = made_up_copies() + [(1000 + i, t) for i, t in enumerate(versions)]
    _, component = brute_force_components(docs)
    assert component[1021] == component[1022] == 1020
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in band_join.copy_groups(rows).collect()}
    assert found == {i: c for i, c in component.items() if c != i}
    assert band_join.copy_groups(rows.limit(0)).count() == 0


def test_band_groups_leave_only_their_table(spark):
    stored = lambda: {f.name for f in Path(ensure_checkpoint_dir(spark).removeprefix("file:"), "civiclake-materialized").glob("*")}
    earlier = stored()
    groups = band_join.copy_groups(spark.createDataFrame(made_up_copies(), "doc_id long, text string"))
    assert len(stored() - earlier) == 1 and groups.count() > 10


def test_parity_bits_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for n in [1, 2, 63, 64, 65, 200, 5000]:
        tokens = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
        a, b = tokens[:n], tokens[n // 5 : n + n // 3]
        x, y = sorted((ngram_join._parity(a), ngram_join._parity(b)), key=len)
        folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
        assert sum(int(v).bit_count() for v in (x ^ folded).view(np.uint64)) <= len(np.setxor1d(a, b))
    assert len(ngram_join._parity(tokens[:0])) == 0


def test_one_id_with_two_texts(spark):
    texts = {i: t for i, t in made_up_copies()[:1]}[0]
    docs = spark.createDataFrame([(5, texts), (5, "quite another text of more than five words"), (9, texts + " end")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in ngram_join.near_duplicates(docs).collect()) == [(5, 5), (5, 5), (9, 5)]


def test_fingerprints_of_odd_documents(odd_documents):
    """Rows and other columns stay; texts without words, null ones too, share a fingerprint."""
    found = minhash.add_fingerprint(odd_documents.withColumn("fingerprint", odd_documents.lang))
    rows = found.collect()
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "score", "fingerprint"] and len(rows) == 9
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[1] == prints[2] and prints[3] == prints[4] != prints[5] and len(set(map(len, prints.values()))) == 1
    assert minhash.add_fingerprint(odd_documents.limit(0)).count() == 0
