"""Phrases whose words stand together more often than apart.

Words are numbered, and every shard of the corpus gets an FM-index over its word
ids: the Burrows-Wheeler transform of the ids and of their reverse.  A phrase is
an interval in both.  Extending all intervals of a length by one word, to the left
in one index and to the right in the other, lists every longer phrase of the shard
with its count.  The counts are summed across shards.

A phrase is never more frequent than its parts, so rare words and rare pairs cut the
text before it is indexed, and only phrases that may be frequent leave a shard.  This
saves work and changes no count.  Tasks know the frequent ones by marks in a table of
fixed size, so what a task holds does not grow with the corpus.  To find the marks,
phrases are first counted by a checksum, which takes a few bytes each where their text
takes twenty; phrases with one checksum are marked together.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.katz import pack, unpack
from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

LONGEST = 4
# Words that a task indexes at once.
SHARD_WORDS = 1 << 20
# Different words a task counts, or numbers, before it hands its counts on.
HELD_WORDS = 400_000
# Bytes of text that are split into words at once, or one longer text.
SPLIT_BYTES = 1 << 20
# Bits of the table that marks frequent words and phrases.  Each stands for 32
# neighbouring checksums.
MARKS = 1 << 27
# Frequent words that are marked at most.  With more, most bits would be set and cut
# little, so the text is not cut and shards report all phrases.
MAX_SENT = MARKS >> 1
# Checksums, as a power of two, that are summed up at once.
PART = 22
# Groups in which the best phrases are chosen before the last choice.
SPREAD = 64
# Tabs count as spaces; punctuation and line ends end a piece.
ENDS = b".,;:!?\n\x0b\x0c\r"
SPACING = bytes.maketrans(b"\t" + ENDS, b" " + b"\n" * len(ENDS))
# Where spaces meet is no word, and not the end of a piece either.
SPACES = {b"": -1, b"\n": 0}
COUNTED = "lang string, phrase binary, n long"


def _checksum(words: Iterable[np.ndarray]) -> np.ndarray:
    """32-bit checksums of phrases, from those of their first words, second words and so on."""
    return reduce(lambda phrase, word: (phrase * 0x1E3779B1 + word) % 0xFFFFFFFB, words)


def _marked(marks: bytes, checksums: np.ndarray) -> np.ndarray:
    return np.frombuffer(marks, np.uint8)[checksums >> 8] >> (checksums >> 5 & 7).astype(np.uint8) & 1 > 0


class Numbers(dict):
    """Numbers the words of a language as they come.  Rare words are 0, like the end
    of a piece; a few may pass for frequent, which changes no count."""

    def __init__(self, lang: str, marks: bytes | None) -> None:
        super().__init__(SPACES)
        self.start, self.marks = zlib.crc32(lang.encode() + b"\0"), marks
        self.words, self.sums = [b""], array("q", [0])

    def __missing__(self, word: bytes) -> int:
        checksum, number = zlib.crc32(word, self.start), 0
        if self.marks is None or self.marks[checksum >> 8] >> (checksum >> 5 & 7) & 1:
            number = len(self.words)
            self.words.append(word)
            self.sums.append(checksum)
        self[word] = number
        return number

    def checksums(self, phrases: Iterable[np.ndarray]) -> np.ndarray:
        """Checksums of phrases, given the numbers of their first words, second words and so on."""
        sums = np.frombuffer(self.sums, np.int64)
        return _checksum(sums[ids] for ids in phrases)

    def frequent_pairs(self, ids: np.ndarray) -> np.ndarray:
        """Whether each word and the next one are a frequent pair."""
        return _marked(self.marks, self.checksums((ids[:-1], ids[1:]))) & (ids[:-1] > 0) & (ids[1:] > 0)


def words_of(texts: list[bytes]) -> list[bytes]:
    """The lower-cased words of all texts, with a line end after each piece and
    empty words where spaces meet."""
    data = b"\n".join([*texts, b""]).lower().translate(SPACING)
    return data.replace(b"\n", b" \n ").split(b" ")


def _by_lang(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part, texts, size = batch.slice(at, 256), defaultdict(list), 0
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                texts[lang].append(text)
                size += len(text)
                if size > SPLIT_BYTES:
                    yield from texts.items()
                    texts, size = defaultdict(list), 0
            yield from texts.items()


def _counted(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang]).take(pa.array(np.zeros(len(counts), np.int32))), phrases.cast(pa.binary()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's count, and under a null phrase the number of all words."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def report() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            for mark in (b"", b"\n"):
                found.pop(mark, None)
            yield _counted(lang, pa.array([None, *found], pa.binary()), np.array([sum(found.values()), *found.values()]))
        counts.clear()

    for lang, texts in _by_lang(batches):
        counts[lang].update(words_of(texts))
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from report()
    yield from report()


class Index:
    """One direction of a shard's FM-index, exact for phrases of up to ``depth`` words."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        rank, span = ids.astype(np.int64), 1
        while span < depth:
            rank = rank * (rank.max() + 1) + np.r_[rank[span:], np.zeros(span, np.int64)]
            span *= 2
            if span < depth:
                rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
        before = ids[np.argsort(rank, kind="stable") - 1]
        # Where the k-th suffix comes from, and the word it starts with.
        self.source = np.argsort(before, kind="stable")
        self.word = before[self.source]

    def extend(self, low: np.ndarray, size: np.ndarray, twin: np.ndarray) -> tuple[np.ndarray, ...]:
        """All intervals one word longer: the word, the shorter interval each comes
        from, start, size, and start in the twin index."""
        owner = np.zeros(len(self.word), np.int32)
        owner[np.repeat(low - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())] = np.repeat(np.arange(1, len(low) + 1), size)
        owner = owner[self.source]
        start = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (self.word[1:] != self.word[:-1])])
        count, origin, word = np.diff(np.r_[start, len(owner)]), owner[start] - 1, self.word[start]
        start, count, origin, word = (a[origin >= 0] for a in (start, count, origin, word))
        # The twin interval holds the same places, in the order of the added word.
        order = np.argsort(origin, kind="stable")
        passed = np.cumsum(count[order]) - count[order]
        first = np.r_[True, np.diff(origin[order]) > 0]
        offset = np.empty_like(passed)
        offset[order] = passed - np.maximum.accumulate(np.where(first, passed, 0))
        inside = word > 0
        return tuple(a[inside] for a in (word, origin, start, count, twin[origin] + offset))


def shard_phrases(ids: np.ndarray, depth: int, shortest: int = 2) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every phrase of ``shortest`` to ``depth`` ids, as rows of ids, with its
    count.  Zeros part pieces; ``ids`` begins and ends with one."""
    left, right = Index(ids, depth), Index(ids[::-1], depth) if depth > 2 else None
    words, low, size = np.unique(np.sort(ids), return_index=True, return_counts=True)
    words, low, size = (a[words > 0] for a in (words, low, size))
    phrases, twin = words[:, None], low
    for length in range(2, depth + 1):
        to_left = length % 2 == 0
        if to_left:
            word, origin, low, size, twin = left.extend(low, size, twin)
        else:
            word, origin, twin, size, low = right.extend(twin, size, low)
        pair = (word[:, None], phrases[origin])
        phrases = np.hstack(pair if to_left else pair[::-1])
        if length >= shortest:
            yield phrases, size


def cut_rare_pairs(ids: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """``ids`` with a zero between words that are not ``joined`` to the next one, and
    without words that then stand alone."""
    in_pair = np.r_[joined, False] | np.r_[False, joined]
    woven = np.zeros(2 * len(ids), ids.dtype)
    woven[::2] = ids
    keep = np.empty(len(woven), bool)
    keep[::2], keep[1::2] = in_pair, np.r_[~joined, True] & in_pair
    return np.r_[np.zeros(1, ids.dtype), woven[keep]]


def _shards(batches: Iterable[pa.RecordBatch], marks: bytes | None, pairs: bool) -> Iterator[list[tuple[str, Numbers, np.ndarray]]]:
    """The numbered words of each shard, by language, cut at rare words and, if
    ``pairs``, at rare pairs."""
    held: dict[str, list[np.ndarray]] = defaultdict(list)
    numbers: dict[str, Numbers] = {}
    size = 0

    def shard() -> list[tuple[str, Numbers, np.ndarray]]:
        return [(lang, numbers.pop(lang), np.concatenate([np.zeros(1, np.int32), *held.pop(lang)])) for lang in list(held)]

    for lang, texts in _by_lang(batches):
        found = words_of(texts)
        if lang not in numbers:
            numbers[lang] = Numbers(lang, marks)
        known = numbers[lang]
        ids = np.fromiter(map(known.__getitem__, found), np.int32, len(found))
        ids = ids[ids >= 0]
        ids = ids[np.r_[True, (ids[1:] > 0) | (ids[:-1] > 0)]]
        if marks is not None and pairs:
            ids = cut_rare_pairs(ids, known.frequent_pairs(ids))
        held[lang].append(ids)
        size += len(ids)
        if size > SHARD_WORDS or sum(map(len, numbers.values())) > HELD_WORDS:
            yield shard()
            size = 0
    yield shard()


def count_checksums(batches: Iterable[pa.RecordBatch], marks: bytes, least: int, longest: int) -> Iterator[pa.RecordBatch]:
    """How often each checksum of a phrase of 2 to ``longest`` words occurs in a shard,
    up to ``least``.  ``marks`` tells the frequent words."""
    for shard in _shards(batches, marks, False):
        found = [np.zeros(0, np.uint32)]
        for _, known, ids in shard:
            for length in range(2, min(longest, len(ids)) + 1):
                words = [ids[i : len(ids) - length + 1 + i] for i in range(length)]
                whole = np.logical_and.reduce([w > 0 for w in words])
                found.append(known.checksums(w[whole] for w in words).astype(np.uint32))
        checksums, counts = np.unique(np.concatenate(found), return_counts=True)
        parts, starts = np.unique(checksums >> PART, return_index=True)
        steps = [pack(np.diff(c & (1 << PART) - 1, prepend=np.uint32(0))) for c in np.split(checksums, starts[1:])]
        counts = [pack(c) for c in np.split(np.minimum(counts, least), starts[1:])]
        columns = [pa.array(parts, pa.int32()), pa.array(steps[: len(parts)], pa.binary()), pa.array(counts[: len(parts)], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "steps", "counts"])


def mark_checksums(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The marks of checksums that all shards together counted ``least`` times or
    more, for rows sorted by part."""
    part, total, marks = None, None, None

    def marked() -> pa.RecordBatch:
        bits = np.packbits(marks, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], names=["part", "marks"])

    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("part", "steps", "counts")), strict=True):
            at, steps, counts = (value.as_py() for value in row)
            if at != part:
                if part is not None:
                    yield marked()
                part, total, marks = at, np.zeros(1 << PART, np.int64), np.zeros(1 << PART - 5, bool)
            checksums = np.cumsum(unpack(steps))
            total[checksums] += unpack(counts)
            marks[checksums[total[checksums] >= least] >> 5] = True
    if part is not None:
        yield marked()


def count_phrases(batches: Iterable[pa.RecordBatch], marks: bytes | None, shortest: int, depth: int) -> Iterator[pa.RecordBatch]:
    """The phrases of every shard with their counts.  ``marks`` tells the frequent
    words and phrases; others are left out, but for a few that share a mark."""
    for shard in _shards(batches, marks, True):
        while shard:
            lang, known, ids = shard.pop()
            if len(ids) < 2:
                continue
            names = pa.array(known.words, pa.binary())
            for phrases, counts in shard_phrases(ids, depth, shortest):
                if marks is not None:
                    frequent = _marked(marks, known.checksums(phrases.T))
                    phrases, counts = phrases[frequent], counts[frequent]
                for at in range(0, len(counts), 1 << 16):
                    text = [names.take(pa.array(column)) for column in phrases[at : at + (1 << 16)].T]
                    joined = pc.binary_join_element_wise(*text, pa.scalar(b" ", pa.binary()))
                    yield _counted(lang, joined, counts[at : at + (1 << 16)])


def _word_marks(words: DataFrame) -> bytes | None:
    """The table with the marks of frequent words, or None if they are too many."""
    if words.count() > MAX_SENT:
        return None
    checksum = F.crc32(F.concat("lang", F.lit("\0"), "phrase").cast("binary"))
    bit = words.select(F.shiftright(checksum, 5).alias("bit"))
    part = F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))")
    found = bit.groupBy(F.expr("bit div 64").alias("at")).agg(part.alias("bits")).toArrow()
    table = np.zeros(MARKS // 64, "<i8")
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()


def _phrase_marks(texts: DataFrame, words: bytes, least: int, longest: int) -> bytes:
    """The table with the marks of frequent phrases, and of the frequent ``words``."""
    counted = texts.mapInArrow(lambda batches: count_checksums(batches, words, least, longest), "part int, steps binary, counts binary")
    laid = counted.repartition("part").sortWithinPartitions("part")
    found = laid.mapInArrow(lambda batches: mark_checksums(batches, least), "part int, marks binary").toArrow()
    table = np.zeros((1 << 32 - PART, 1 << PART - 8), np.uint8)
    for part, marks in zip(found["part"].to_pylist(), found["marks"].to_pylist(), strict=True):
        table[part] = np.frombuffer(marks, np.uint8)
    return (table.ravel() | np.frombuffer(words, np.uint8)).tobytes()


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur ``least`` times or
    more in their language (``lang``, ``phrase``, ``n``), and each language's number
    of words (``lang``, ``words``).  A null language is ``und``, a null text empty."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def summed(counter, *settings) -> DataFrame:
        rows = texts.mapInArrow(lambda batches: counter(batches, *settings), COUNTED)
        total = rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
        return materialize(total.where(F.col("phrase").isNull() | (F.col("n") >= least)))

    words = summed(count_words)
    frequent = words.where("phrase is not null")
    marks = _word_marks(frequent)
    if marks is not None:
        marks = _phrase_marks(texts, marks, least, longest)
    found = summed(count_phrases, marks, 2, longest)
    return frequent.unionByName(found), words.where("phrase is null").select("lang", F.col("n").alias("words"))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, cover: int = 80, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of 2 to 4 words by how firmly they hold
    together: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the
    counts of its parts), ``n`` (words of the language) and ``score``.

    A phrase is as firm as its weakest cut, which scores two million times
    ``a / (l + r)``, rounded down.  One that mostly (``cover`` percent) occurs
    inside a longer phrase is left out.  An empty table gives no rows.
    """
    counts, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("length")).where("length > 1")
    # A longer phrase holds one that is longer by one word and at least as frequent.
    inner = phrases.where("length > 2").withColumn("part", F.explode(F.array(*(_part(F.col("words"), i, F.col("length") - 1) for i in (1, 2)))))
    outer = inner.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("outer"))
    exact = "decimal(38,0)"
    free = phrases.join(outer, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (F.col("outer").cast(exact) * 100 < F.col("a").cast(exact) * cover)
    )
    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("first"),
        _part(F.col("words"), F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.call_function("div", F.col("a").cast("decimal(30,0)") * 2_000_000, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score.cast("long"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weak"))
    rows = weakest.select("lang", "phrase", "a", "weak.l", "weak.r", "weak.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first choice, within parts of a language, bounds what the last one sorts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    near = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    last = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return last.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
