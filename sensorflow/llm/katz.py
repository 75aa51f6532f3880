"""Log-probabilities of texts under a Katz backoff model of the corpus.

A word's chance depends on the word before it.  Pairs seen in the training texts
share out a little less than their frequency (Good-Turing discounts); what they
leave goes to the words never seen there, by their own discounted frequency, with
a weight that makes every context's chances add up to exactly one.

Counts are global and grow with the corpus, so no task holds them all.  Documents
form blocks.  Each block sends its different words, and then its different pairs,
to tables partitioned by a hash of word or context, which add up all blocks'
counts and answer each block in the order it asked.  Equal pairs leave a block
once, however often they stand in it, and contexts as common as "the" are spread
over all partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

BLOCK_TOKENS = 1 << 22
# Tokens of the corpus for each partition of a count table.
PARTITION_TOKENS = 1 << 20
# Counts above this are taken as they are; lower ones are discounted.
DISCOUNTED = 5
# A context with more than this share of all tokens is spread over all partitions.
COMMON = 1e-5

BLOCKS = "block long, doc_id array<long>, held array<boolean>, sizes array<long>, tokens binary, words binary, places binary"
QUESTIONS = "bucket long, block long, keys binary, trained binary, frequency binary"
ANSWERS = "block long, bucket long, kind string, counts binary, classes binary, known binary, topic long, stats array<double>"


def pack(values: np.ndarray) -> bytes:
    """Integers or doubles in few bytes: the narrowest type, bytes of equal rank together."""
    if values.dtype.kind in "iu":
        values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.dtype.str.encode() + b" " + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    stored, data = packed.split(b" ", 1)
    stored = np.dtype(stored.decode())
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(stored.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(stored).ravel().astype(kind)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discounts of counts 0 to ``DISCOUNTED + 1``; ``seen[r]`` is how many
    items occur ``r`` times.  Where these are too few for a discount between 0
    and 1, half an occurrence is taken off."""
    out = np.ones(DISCOUNTED + 2)
    last = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / max(seen[1], 1)
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * seen[r + 1] / (r * max(seen[r], 1))
        found = (ratio - last) / (1 - last) if last < 1 else 0
        out[r] = found if 0 < found < 1 else 1 - 0.5 / r
    return out


class Shares:
    """What counted items get of a context's chances, and what is left over."""

    def __init__(self, discount: np.ndarray) -> None:
        self.discount = discount
        self.freed = (1 - discount[1:-1]) * np.arange(1, DISCOUNTED + 1)

    def total(self, total: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Denominator and left-over share.  ``classes`` has the number of items
        with each discounted count; without any, one more occurrence is set aside."""
        freed = classes @ self.freed
        full = freed <= 0
        return total + full, (freed + full) / (total + full)

    def of(self, counts: np.ndarray, total: np.ndarray) -> np.ndarray:
        return counts * self.discount[np.minimum(counts, DISCOUNTED + 1)] / total


def _classes(counts: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """For each owner, how many of its counts are 1, 2 and so on."""
    low = (counts > 0) & (counts <= DISCOUNTED)
    return np.bincount(owner[low] * DISCOUNTED + counts[low] - 1, minlength=owners * DISCOUNTED).reshape(owners, DISCOUNTED)


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents, words numbered as they come; the end is an empty word.

    ``words`` has the hashes of the block's words in ascending order, and
    ``places`` their numbers in that order.
    """
    number, place = count(), TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
        order = np.argsort(hashes, kind="stable")
        packed = {"tokens": pack(np.concatenate(tokens)), "words": pack(hashes[order]), "places": pack(order)}
        row = {"block": place + next(number), "doc_id": ids, "held": held, "sizes": sizes, **packed}
        return pa.RecordBatch.from_pylist([row], pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), *((name, pa.binary()) for name in packed)]))

    names, ids, held, sizes, tokens = defaultdict(count().__next__), [], [], [], []
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part, words = batch.slice(at, 256), []
            for text in part.column("text").to_pylist():
                found = text.lower().split()
                words += found
                words.append(b"")
                sizes.append(len(found) + 1)
            ids += part.column("doc_id").to_pylist()
            held += part.column("held").to_pylist()
            tokens.append(np.fromiter(map(names.__getitem__, words), np.uint32, len(words)))
            if sum(map(len, tokens)) > BLOCK_TOKENS:
                yield block()
                names, ids, held, sizes, tokens = defaultdict(count().__next__), [], [], [], []
    if ids:
        yield block()


def _learned(block: dict) -> np.ndarray:
    """Whether each token of a block is learned from."""
    return np.repeat(~np.array(block["held"], bool), block["sizes"])


def _questions(block: int, bucket: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bucket; ``bucket`` is in ascending order."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    for a, b in zip(starts, [*starts[1:], len(bucket)], strict=True):
        packed = [pa.array([pack(c[a:b])], pa.binary()) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([int(bucket[a])]), pa.array([block]), *packed], names=["bucket", "block", "keys", "trained", "frequency"])


def _answers(rows: list[dict]) -> pa.Table:
    kinds = {"block": pa.int64(), "bucket": pa.int64(), "kind": pa.string(), "counts": pa.binary(), "classes": pa.binary(), "known": pa.binary(), "topic": pa.int64(), "stats": pa.list_(pa.float64())}
    return pa.Table.from_pylist(rows, pa.schema(list(kinds.items())))


def _merge(table: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The questions of a bucket, where each begins, and for all their keys: the
    different ones, which of these each key is, and their global counts."""
    rows = table.to_pylist()
    keys = [unpack(r["keys"], np.uint64) for r in rows]
    unique, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, np.concatenate([unpack(r["trained"]) for r in rows]), len(unique)).astype(np.int64)
    return rows, np.cumsum([0, *map(len, keys)]), unique, which, total


def _histogram(total: np.ndarray) -> list[float]:
    """Sum and number of the counts, and how many are 1, 2 and so on."""
    return [float(total.sum()), float((total > 0).sum()), *np.bincount(total[total <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].astype(float)]


def _told(answers: pa.Table, kind: str) -> list[dict]:
    """A block's answers of one kind, in the order it asked."""
    return sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])


class Pairs:
    """The different pairs of context and word in a block, in bucket order."""

    def __init__(self, blocks: pa.Table, answers: pa.Table, buckets: int, common: float) -> None:
        self.block = blocks.to_pylist()[0]
        found = _told(answers, "word")
        order = unpack(self.block["places"])
        number, counts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        number[order] = np.concatenate([unpack(r["known"]) for r in found])
        counts[order] = np.concatenate([unpack(r["counts"]) for r in found])
        tokens = unpack(self.block["tokens"]).astype(np.int64)
        # A text starts after the end of another, so the end word is its first context.
        before = np.r_[0, tokens[:-1]]
        before[np.cumsum([0, *self.block["sizes"][:-1]])] = tokens[-1]
        self.counts = counts[tokens]
        key = number[before].astype(np.uint64) << np.uint64(32) | number[tokens].astype(np.uint64)
        self.key, first, self.which = np.unique(key, return_index=True, return_inverse=True)
        self.frequency, self.context = self.counts[first], counts[before[first]]
        odd, context = np.uint64(0x9E3779B97F4A7C15), self.key >> np.uint64(32)
        mixed = np.where(self.context > common, self.key * odd, context) * odd
        self.bucket = ((mixed >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(self.bucket, kind="stable")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (add-one word frequencies)
    and ``score``, both as log10 of the text's probability.

    Tokens are the lower-cased words and one end.  The model learns from the
    documents for which ``held_out`` is false or null.  A null text is empty;
    repeated rows are learned from, and scored, each time.  All unknown words
    together are one more word of the vocabulary.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = materialize(rows.mapInArrow(_split, BLOCKS))
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets, common = 1 + size // PARTITION_TOKENS, max(PARTITION_TOKENS, COMMON * size)

    def ask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                words = unpack(block["words"], np.uint64)
                trained = np.bincount(unpack(block["tokens"])[_learned(block)], minlength=len(words))[unpack(block["places"])]
                bucket = (words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                yield from _questions(block["block"], bucket, words, trained, np.zeros(len(words), np.int64))

    def answer_words(table: pa.Table) -> pa.Table:
        rows, starts, unique, which, total = _merge(table)
        bucket = rows[0]["bucket"]
        if (len(unique) + 1) * buckets >= 1 << 32:
            raise ValueError("more different words than 32-bit numbers")
        # Frequent words get low numbers, which take less room.
        number = np.empty(len(unique), np.int64)
        number[np.argsort(-total, kind="stable")] = np.arange(len(unique)) * buckets + bucket
        out = [{"kind": "sum", "topic": -1, "stats": _histogram(total)}]
        for row, a, b in zip(rows, starts, starts[1:], strict=False):
            mine = which[a:b]
            out.append({"block": row["block"], "bucket": bucket, "kind": "word", "counts": pack(total[mine]), "known": pack(number[mine])})
        return _answers(out)

    words = materialize(blocks.mapInArrow(ask_words, QUESTIONS).groupBy("bucket").applyInArrow(answer_words, ANSWERS))
    trained, vocabulary, *seen = _sums(words).get(-1, np.zeros(DISCOUNTED + 3))
    single = Shares(discounts(np.r_[0, seen]))
    tokens, unknown = single.total(np.array([trained]), np.array([seen[:DISCOUNTED]]))

    def chance(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, single.of(counts, tokens[0]), unknown[0])

    def ask_pairs(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = Pairs(blocks, answers, buckets, common)
        learned = np.bincount(pairs.which[_learned(pairs.block)], minlength=len(pairs.key))
        # The top bit tells a table that it sees only part of the context.
        asked = (a[pairs.order] for a in (pairs.key, learned, pairs.frequency * 2 + (pairs.context > common)))
        return pa.Table.from_batches(list(_questions(pairs.block["block"], pairs.bucket[pairs.order], *asked)))

    def answer_pairs(table: pa.Table) -> pa.Table:
        rows, starts, unique, which, total = _merge(table)
        frequency = np.empty(len(unique), np.int64)
        frequency[which] = np.concatenate([unpack(r["frequency"]) for r in rows])
        contexts, owner = np.unique(unique >> np.uint64(32), return_inverse=True)
        classes = _classes(total, owner, len(contexts))
        known = np.bincount(owner, np.where(total > 0, chance(frequency >> 1), 0), len(contexts))
        spread = np.zeros(len(contexts), bool)
        spread[owner] = frequency & 1
        out = [{"kind": "sum", "topic": -1, "stats": _histogram(total)}]
        out += [{"kind": "sum", "topic": int(contexts[i]), "stats": [*classes[i].astype(float), known[i]]} for i in np.flatnonzero(spread)]
        for row, a, b in zip(rows, starts, starts[1:], strict=False):
            # A block's keys are sorted, so each context begins where it differs from the one before.
            mine = owner[which[a:b]]
            mine = mine[np.r_[True, mine[1:] != mine[:-1]]]
            out.append({"block": row["block"], "bucket": row["bucket"], "kind": "pair", "counts": pack(total[which[a:b]]), "classes": pack(classes[mine].ravel()), "known": pack(known[mine])})
        return _answers(out)

    texts = blocks.drop("words")
    asked = texts.groupBy("block").cogroup(words.where("kind = 'word'").groupBy("block")).applyInArrow(ask_pairs, QUESTIONS)
    pairs = materialize(asked.groupBy("bucket").applyInArrow(answer_pairs, ANSWERS))
    sums = _sums(pairs)
    double = Shares(discounts(np.r_[0, sums.pop(-1, np.zeros(DISCOUNTED + 3))[2:]]))

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = Pairs(blocks, answers, buckets, common)
        found = _told(answers, "pair")
        context = pairs.key[pairs.order] >> np.uint64(32)
        changes = np.r_[True, (context[1:] != context[:-1]) | np.diff(pairs.bucket[pairs.order]).astype(bool)]
        classes = np.concatenate([unpack(r["classes"], np.float64) for r in found]).reshape(-1, DISCOUNTED)
        known = np.concatenate([unpack(r["known"], np.float64) for r in found])
        for i, name in enumerate(context[changes].tolist()):
            if name in sums:
                classes[i], known[i] = sums[name][:-1], sums[name][-1]
        owner = np.cumsum(changes) - 1
        total = pairs.context[pairs.order]
        whole, left = double.total(total[changes], classes)
        counts = np.concatenate([unpack(r["counts"]) for r in found])
        backoff = np.where(total[changes] > 0, left / (1 - known), 1.0)
        value = np.where(counts > 0, double.of(counts, whole[owner]), backoff[owner] * chance(pairs.frequency[pairs.order]))
        logs = np.empty(len(value))
        logs[pairs.order] = np.log10(value)
        block, starts = pairs.block, np.cumsum([0, *pairs.block["sizes"][:-1]])
        base = np.log10((pairs.counts + 1) / (trained + vocabulary + 1))
        n = len(starts)
        return pa.table({
            "doc_id": pa.array(block["doc_id"], pa.int64()), "held_out": pa.array(block["held"], pa.bool_()), "n_tokens": pa.array(block["sizes"], pa.int64()),
            "n_known": pa.array(np.add.reduceat((pairs.counts > 0).astype(np.int64), starts)), "train_tokens": pa.array(np.full(n, int(trained))),
            "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(logs[pairs.which], starts)),
        })

    told = words.where("kind = 'word'").unionByName(pairs.where("kind = 'pair'"))
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, result)


def _sums(answers: DataFrame) -> dict[int, np.ndarray]:
    """The statistics of each topic over all partitions: one for all counts, and one
    for each common context, of which there are at most ``1 / COMMON``."""
    parts = answers.where("kind = 'sum'").select("topic", F.posexplode("stats").alias("at", "value"))
    found: dict[int, dict[int, float]] = defaultdict(dict)
    for topic, at, value in parts.groupBy("topic", "at").agg(F.sum("value")).collect():
        found[topic][at] = value
    return {topic: np.array([values[i] for i in sorted(values)]) for topic, values in found.items()}
