"""Merkle manifests against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorflow.llm.merkle import fold, merkle_manifest, proof_hash, row_hash


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top hash, and each node's siblings on the left and right of every run."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf].append(("".join(nodes[run.start : own]), "".join(nodes[own + 1 : run.stop])))
        nodes = [_hash(*nodes[r.start : r.stop]) for r in runs]
        members = [sum((members[i] for i in r), []) for r in runs]
    return nodes[0], proofs


def _expected(rows, fanout):
    """Per leaf in order: group, leaf, subroot, root and proof."""
    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, _hash(_field(i), _field(lang), _field(text))))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in langs}
    root, tops = _tree([trees[g][0] for g in langs], fanout)
    out = []
    for g, top in zip(langs, tops, strict=True):
        for (*_, leaf), proof in zip(sorted(groups[g]), trees[g][1], strict=True):
            out.append((g, leaf, trees[g][0], root, [*proof, *top]))
    return out


ODD = [(None, "fr", "no id"), (7, "fr", None), (7, "fr", None), (3, None, "é:1"), (4, "", ""), (5, "Z", "x"), (6, "é", "y" * 5000)]
TREES = [
    [(1, "en", "alone")],
    [(i, "en", f"text {i}") for i in range(17)] + ODD,
    [(i, "en" if i % 3 else None, "same") for i in range(300)],
]


@pytest.mark.parametrize(("rows", "fanout"), [(TREES[0], 2), (TREES[1], 2), (TREES[1], 3), (TREES[2], 2)], ids=["one row", "odd rows", "runs of three", "several pivots"])
def test_manifest_equals_a_tree_built_node_by_node(spark, rows, fanout):
    df = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    # Columns named like the operator's own must not disturb it.
    leaves = df.select("id", "lang", row_hash(F.col("id"), F.col("lang"), F.col("text")).alias("leaf"), F.lit("mine").alias("tree"), F.lit(0).alias("at"))
    found = merkle_manifest(leaves, "leaf", "lang", "id", fanout)
    assert found.columns == ["id", "lang", "leaf", "tree", "at", "subroot", "root", "proof"]
    got = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).withColumn("short", proof_hash(F.col("proof"))).collect()
    key = repr
    assert sorted(((r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=key) == sorted(_expected(rows, fanout), key=key)
    assert all(r.folded == r.root and r.tree == "mine" for r in got)
    assert all(r.short == _hash(*(a + b for a, b in r.proof)) for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = spark.createDataFrame([(i, "en", f"text {i}") for i in range(40)], "id long, lang string, text string")
    leaf = row_hash(F.col("id"), F.col("text"))
    leaves = df.select("id", "lang", leaf.alias("leaf"), row_hash(F.col("id"), F.concat("text", F.lit("."))).alias("other"))
    found = merkle_manifest(leaves, "leaf", "lang", "id").withColumn("folded", fold(F.col("other"), F.col("proof")))
    assert found.where("folded = root").count() == 0


def test_an_empty_table_has_an_empty_manifest(spark):
    leaves = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle_manifest(leaves, "leaf", "lang", "id").collect() == []
