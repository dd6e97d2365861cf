"""Merkle manifests against trees built level by level in memory."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from couponflow.llm import merkle
from couponflow.llm.jobs import verified_manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and for each leaf its siblings level by level."""
    proofs, nodes, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    proofs[i] += [nodes[j] for j in run if j != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """For each (group, key): subroot, root and digest of the proof."""
    found, groups = {}, []
    for group, own in groupby(sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])), key=lambda r: r[0]):
        own = list(own)
        groups.append((own, *tree([r[2] for r in own])))
    root, above = tree([subroot for _, subroot, _ in groups])
    for (own, subroot, proofs), more in zip(groups, above):
        found |= {(r[0], r[1]): (subroot, root, digest(*proof, *more)) for r, proof in zip(own, proofs)}
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "": 2, "b": 8}, {"é": 9, "z": 65, None: 64, "a": 700}, {f"g{i}": i % 3 + 1 for i in range(20)}])
@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_trees_in_memory(spark, sizes, levels):
    rows = [(group, key * 3, digest(str(group), str(key))) for group, n in sizes.items() for key in range(n)]
    leaves = spark.createDataFrame(rows, "lang string, doc_id bigint, leaf string").withColumn("presented", F.when(F.col("doc_id") % 2 == 0, F.col("leaf")).otherwise(F.lit("changed")))
    found = verified_manifest(leaves.repartition(5), levels).join(leaves.select("leaf", "lang"), "leaf").collect()
    assert {(r.lang, r.doc_id): (r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.verified == (r.doc_id % 2 == 0) == (r.folded_root == r.root) for r in found)


def test_leaf_digest(spark):
    row = spark.createDataFrame([(12, "é", None)], "a int, b string, c string").select(merkle.leaf_digest("a", "b", "c").alias("d")).first()
    assert row.d == digest("2:12", "2:é", "-")


def test_repeated_rows_missing_keys_and_nothing(spark):
    rows = [(None, None, digest("x"), 1), (None, None, digest("x"), 2), ("a", None, digest("y"), 3), ("a", 4, digest("y"), 4)]
    leaves = spark.createDataFrame(rows, "lang string, doc_id bigint, leaf string, root int")
    found = merkle.build_manifest(leaves, "lang", "doc_id").select("*", merkle.folded_root("leaf", "proof").alias("folded"))
    assert found.columns == ["lang", "doc_id", "leaf", "subroot", "root", "proof", "folded"]
    assert [r.folded == r.root for r in found.collect()] == [True] * 4
    assert merkle.build_manifest(leaves.limit(0), "lang", "doc_id").count() == 0
