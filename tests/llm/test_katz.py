"""Katz scores against a model kept in dictionaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import katz

DOCS = "doc_id long, text string"


def _discount(counts, r):
    seen = Counter(counts)
    last = 6 * seen[6] / max(seen[1], 1)
    if r > 5:
        return 1
    ratio = (r + 1) * seen[r + 1] / (r * max(seen[r], 1))
    found = (ratio - last) / (1 - last) if last < 1 else 0
    return found if 0 < found < 1 else 1 - 0.5 / r


def _share(items, all_counts):
    """The chance of each counted item, and what is left for the rest."""
    kept = {k: c * _discount(all_counts, c) for k, c in items.items()}
    total = sum(items.values())
    if all(c > 5 for c in items.values()):
        total += 1
    return {k: v / total for k, v in kept.items()}, 1 - sum(kept.values()) / total


class Model:
    def __init__(self, texts):
        words, pairs = Counter(), defaultdict(Counter)
        for tokens in texts:
            words.update(tokens)
            for a, b in zip([None, *tokens], tokens):
                pairs[a][b] += 1
        self.words, self.left = _share(words, words.values())
        counts = [c for followers in pairs.values() for c in followers.values()]
        self.pairs = {a: _share(f, counts) for a, f in pairs.items()}
        self.counts = words

    def chance(self, before, word):
        alone = self.words.get(word, self.left)
        if before not in self.pairs:
            return alone
        seen, left = self.pairs[before]
        return seen[word] if word in seen else left * alone / (1 - sum(self.words[w] for w in seen))


def _tokens(text):
    return [*(text or "").lower().split(), ""]


def _rows(n=150):
    rng = np.random.default_rng(8)
    words = np.array(["the", "The", "a", *(f"w{i}" for i in range(60))])
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 40), p=share / share.sum())) for _ in range(n)]
    return [*enumerate(texts), (None, "the end"), (n, None), (n + 1, " \t\n"), (n + 2, "never seen words"), (5, texts[5])]


@pytest.mark.parametrize("small", [False, True], ids=["one block", "many blocks and partitions"])
def test_scores_equal_a_model_kept_in_dictionaries(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(katz, "BLOCK_TOKENS", 200)
        monkeypatch.setattr(katz, "PARTITION_TOKENS", 150)
    rows = _rows()

    def held(i):
        return i is not None and i % 4 == 2

    model = Model([_tokens(t) for i, t in rows if not held(i)])
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = katz.score_texts(docs, F.col("doc_id") % 4 == 2).collect()
    trained, vocabulary = sum(model.counts.values()), len(model.counts)
    want = []
    for i, text in rows:
        tokens = _tokens(text)
        score = sum(math.log10(model.chance(a, b)) for a, b in zip([None, *tokens], tokens))
        base = sum(math.log10((model.counts[t] + 1) / (trained + vocabulary + 1)) for t in tokens)
        known = sum(model.counts[t] > 0 for t in tokens)
        want.append((i, held(i), len(tokens), known, trained, round(base, 6), round(score, 6)))
    found = [(*r[:5], round(r.base_score, 6), round(r.score, 6)) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_the_chances_after_every_word_add_up_to_one(spark):
    rows = _rows()[:150]
    model = Model([_tokens(t) for _, t in rows])
    words = sorted(w for w in model.counts if w)
    # Scores of a text, and of the text with one more word, differ by that word and the new end.
    asks = [(1000 + i, w) for i, w in enumerate([*words, "unseen"])]
    got = {r.doc_id: r.score for r in katz.score_texts(spark.createDataFrame([*rows, *asks, (999, None)], DOCS), F.col("doc_id") >= 999).collect()}
    first = [10 ** (got[i] - math.log10(model.chance(w if w in model.counts else "unseen", ""))) for i, w in asks]
    assert abs(sum(first) + 10 ** got[999] - 1) < 1e-9


def test_no_texts_and_nothing_to_learn_from(spark):
    assert katz.score_texts(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []
    (row,) = katz.score_texts(spark.createDataFrame([(1, "a b")], DOCS), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
