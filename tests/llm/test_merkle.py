import hashlib

import pytest
from pyspark.sql import functions as F

from civiclake.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """(root, proofs) of one tree, level by level."""
    proofs, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            other = i ^ 1
            proof.append(nodes[other] if other < len(nodes) else "")
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


def plain_manifest(rows):
    trees = {}
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], plain_leaf(*r))):
        trees.setdefault(lang, []).append((doc_id, plain_leaf(doc_id, lang, text)))
    grown = [plain_tree([node for _, node in leaves]) for leaves in trees.values()]
    root, above = plain_tree([r for r, _ in grown])
    out = []
    for leaves, (subroot, proofs), upper in zip(trees.values(), grown, above):
        out += [(doc_id, node, subroot, sha(*own, *upper)) for (doc_id, node), own in zip(leaves, proofs)]
    return root, sorted(out)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 64, "de": 65}, {"en": 700, "dé": 3, "d": 130, None: 5, "": 2}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009, lang, None if i % 5 == 4 else "añ " * (i % 4)) for lang, n in sizes.items() for i in range(n)]
    rows += rows[:1]  # a repeated row counts twice
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    manifest = merkle.build(docs.select("doc_id", "lang", merkle.leaf(*map(F.col, docs.columns)).alias("leaf")), "lang", ["doc_id"])
    found = merkle.proofs(manifest).select("doc_id", "leaf", "subroot", merkle.digest(), merkle.fold("leaf")).collect()
    root, wanted = plain_manifest(rows)
    assert manifest.root == root and {r[4] for r in found} == {root}
    assert sorted(tuple(r)[:4] for r in found) == wanted


def test_changed_rows_and_clashing_names(spark):
    """Columns are named like the operator's own; a changed value no longer leads to the root."""
    docs = spark.range(200).select("id", F.lit("x").alias("tree"), F.col("id").alias("place"), F.lit("n").alias("node"))
    leaves = docs.withColumn("leaf", merkle.leaf(F.col("id"), F.col("place"))).withColumn("path", merkle.leaf(F.col("id"), F.col("place") + 1))
    manifest = merkle.build(leaves, "tree", ["id"])
    found = merkle.proofs(manifest).toDF(*leaves.columns, "subroot", "siblings")
    checks = found.select(merkle.fold("leaf", "siblings").alias("same"), merkle.fold("path", "siblings").alias("other")).collect()
    assert all(r.same == manifest.root != r.other for r in checks) and len(checks) == 200


def test_an_empty_table_has_no_root(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    manifest = merkle.build(empty, "lang", ["doc_id"])
    assert manifest.root is None and merkle.proofs(manifest).count() == 0
