"""Collocations against counts of every phrase, made one by one."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import phrases

DOCS = "doc_id long, text string, lang string"


def _expected(rows, least, cover, best):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if " " in p and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= cover * a for q, b in candidates.items()):
                continue
            w = p.split(" ")
            cuts = [(found[" ".join(w[:k])], found[" ".join(w[k:])], k) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            rows.append((-score, -a, p.encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _rows():
    rng = np.random.default_rng(3)
    common = ["New", "york", "city", "hall", "the", "of", "é", "a b", "x-y", "The"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " \x0b"]
    rows = [(i, "".join(str(w) + str(m) for w, m in zip(rng.choice(common, 60), rng.choice(marks, 60), strict=True)), ["en", "fr", None][i % 3]) for i in range(40)]
    rows += [(100 + i, "rare%d in new york city hall today" % i, "en") for i in range(30)]
    return [*rows, (200, None, "en"), (201, "", "de"), (202, "one two", "und"), (203, "same same same same same same", "xx"), (203, "same same same same same same", "xx")]


@pytest.mark.parametrize("sent", [phrases.MAX_SENT, 5], ids=["rare words cut", "nothing sent"])
def test_collocations_equal_a_count_of_every_phrase(spark, monkeypatch, sent):
    monkeypatch.setattr(phrases, "MAX_SENT", sent)
    rows = _rows()
    got = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=5, best=40).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 5, 80, 40)


def test_an_index_lists_every_phrase_of_a_shard():
    rng = np.random.default_rng(1)
    ids = np.r_[0, rng.integers(0, 6, 3000), 0].astype(np.int32)
    want = Counter(tuple(ids[i : i + k]) for k in (2, 3, 4) for i in range(len(ids) - k + 1) if ids[i : i + k].all())
    got = {tuple(p): n for found, counts in phrases.shard_phrases(ids, 4) for p, n in zip(found, counts, strict=True)}
    assert got == want


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_a_task_indexes_a_bounded_number_of_words_at_once(monkeypatch):
    sizes, index = [], phrases.shard_phrases
    monkeypatch.setattr(phrases, "shard_phrases", lambda ids, *rest: sizes.append(len(ids)) or index(ids, *rest))
    text = b"new york city hall " * 2_000
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr"] * 128, "text": [text] * 256})
    found = Counter()
    for part in phrases.count_phrases([batch], None, 2, 2):
        for r in part.to_pylist():
            found[r["lang"], r["phrase"]] += r["n"]
    assert found["en", b"york city"] == found["fr", b"york city"] == 128 * 2_000
    assert max(sizes) < 700_000 and sum(sizes) > 2_000_000


def test_rare_phrases_do_not_leave_a_shard(spark):
    # Frequent words in ever new orders: nearly all pairs and longer phrases are rare.
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 100)) + " new york city hall" for _ in range(120)]
    docs = spark.createDataFrame([("en", t.encode()) for t in texts], "lang string, text binary")
    marks = phrases._phrase_marks(docs, phrases._word_marks(spark.createDataFrame([("en", w) for w in [*words, "new", "york", "city", "hall"]], "lang string, phrase string")), 30, 4)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": [t.encode() for t in texts]})
    found = {r["phrase"]: r["n"] for part in phrases.count_phrases([batch], marks, 2, 4) for r in part.to_pylist()}
    assert found == {p: 120 for p in (b"new york", b"york city", b"city hall", b"new york city", b"york city hall", b"new york city hall")}
