"""SimHash groups and embedding groups against brute-force comparisons."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components
from sensorflow.llm.embeddings import near_embeddings
from sensorflow.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, simhash_components


def components(nodes, near):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}


def test_fingerprints_within_three_bits_are_connected(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, 40).tolist()
    nodes = {n ^ -(1 << 63) if flip == 63 else n ^ (1 << flip) for n in base for flip in rng.integers(0, 64, 5).tolist()}
    nodes = sorted(nodes | set(base) | {0, -1, 7, -(2**63)})
    links = fingerprint_links(spark.createDataFrame([(n,) for n in nodes], "node long"), 3)
    found = dict(connected_components(links).collect())
    want = components(nodes, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {n: found.get(n, n) for n in nodes} == want


def test_fingerprint_of_known_texts(spark):
    rows = spark.createDataFrame([("a b",), ("A  B\n",), ("",), (None,), (" \t",)], "text string")
    got = [r[0] for r in rows.select(fingerprint(F.col("text"))).collect()]
    whole = spark.range(1).select(F.xxhash64(F.lit("a b"))).first()[0]
    assert got == [whole, whole, 0, 0, 0]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(3, text, "x"), (1, text + " more", "y"), (1, text + " more", "y"), (None, text, "z"), (5, "other words here", "x"), (6, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    groups = {(r.doc_id, r.component_id) for r in simhash_components(docs).collect()}
    assert groups == {(3, 1), (1, 1), (None, 1), (5, 5), (6, 6), (7, 6)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6]
    assert drop_near_duplicates(docs.where("false")).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 32))
    vectors = [(centres[i % 30] + 0.1 * rng.standard_normal(32)).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 32, None, [math.nan] * 32, [None] * 32, [1.0], [1e30 * x for x in vectors[1]]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    good = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors) if v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)}
    near = {(i, j) for i in good for j in good if i != j and good[i] @ good[j] >= 0.95 * np.linalg.norm(good[i]) * np.linalg.norm(good[j])}
    root = components(list(good), lambda a, b: (a, b) in near)
    got = near_embeddings(rows).collect()
    assert len(got) == len(vectors)
    found = sum(r.n_links for r in got)
    assert 0.95 * len(near) <= found <= len(near)
    assert {r.vec_id: r.component_id for r in got} == {i: root.get(i, i) for i in range(len(vectors))}
    assert near_embeddings(rows.where("vec_id = 152")).first()[1:] == (0, 152, True)
    assert near_embeddings(rows.where("false")).count() == 0


def test_embeddings_of_every_length_are_compared(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = []
    for length, many in ((16, 90), (24, 60), (5, 12)):
        centres = rng.standard_normal((many // 3, length))
        vectors += [(centres[i % len(centres)] + 0.02 * rng.standard_normal(length)).tolist() for i in range(many)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")

    def near(i, j):
        a, b = np.array(vectors[i]), np.array(vectors[j])
        return len(a) == len(b) and a @ b >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b)

    want = components(list(range(len(vectors))), near)
    assert len(set(want.values())) < len(vectors)
    for few in (1024, 20):  # the second length is compared pair by pair, then indexed
        monkeypatch.setattr("sensorflow.llm.embeddings.FEW", few)
        got = {r.vec_id: r.component_id for r in near_embeddings(rows).collect()}
        assert got == {i: want.get(i, i) for i in range(len(vectors))}
