"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over neighbouring words that ignores some of them.
Hashes of the masked words of the benchmark and of the corpus are joined; a
common hash places a benchmark item at one offset of a document, where the words
around the hit are compared.  The masks are chosen so that any 15 words of which
at most 3 were replaced share a seed with their original.  Items of fewer words
have masks of their own, which find any 5 words of which one was replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

LONG_MASKS = ("111011", "11111")
SHORT_MASKS = ("1111", "11101", "11011", "10111")
MASKS = LONG_MASKS + SHORT_MASKS
# Fewest words of an item that the long masks find, and that any mask does.
LONG_ITEM, SHORT_ITEM = 15, 5
MIN_SHARE = 0.8
WINDOW = 20
# Words before a block of WINDOW words, and in all, that hold every window with
# a seed which starts in the block.
BEFORE, REACH = WINDOW, 3 * WINDOW
# Hits compared at a time, which bounds a task's memory.
HITS = 1 << 16
# Benchmark words held by each task at a time; a larger benchmark takes several passes.
SLICE_WORDS = 500_000
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII white space and punctuation separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split()


class Index(NamedTuple):
    """Part of a benchmark: its vocabulary, items, sorted seed hashes by mask, and
    the words of all items with gaps between, in blocks."""

    vocabulary: dict[bytes, int]
    item_ids: list
    items: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    words: np.ndarray
    block_item: np.ndarray
    block_at: np.ndarray
    block_start: np.ndarray
    lengths: np.ndarray
    tiny: dict[tuple[int, ...], list[int]]


def _seeds(ids: np.ndarray, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where every word under the mask is known, and their hashes."""
    count = len(ids) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known, value = np.ones(count, dtype=bool), np.full(count, number + 1, dtype=np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            part = ids[at : at + count]
            known &= part > 0
            value = (value ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
    at = np.flatnonzero(known)
    return at, value[at]


def build_index(items: list[tuple]) -> Index:
    vocabulary: dict[bytes, int] = {}
    item_ids, coded = [i for i, _ in items], []
    for _, own in items:
        coded.append(np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in own], dtype=np.int64))
    gap, tiny = np.full(REACH, -1), {}
    parts, blocks, start, count = [gap], [], REACH, 0
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for item, ids in enumerate(coded):
        if len(ids) < SHORT_ITEM:
            tiny.setdefault(tuple(ids.tolist()), []).append(item)
            continue
        masks = range(len(LONG_MASKS)) if len(ids) >= LONG_ITEM else range(len(LONG_MASKS), len(MASKS))
        for number in masks:
            at, value = _seeds(ids, MASKS[number], number)
            found.setdefault(number, []).append((value, at, count + at // WINDOW))
        own = [(item, at, start + at) for at in range(0, len(ids), WINDOW)]
        blocks += own
        count += len(own)
        parts += [ids, gap]
        start += len(ids) + REACH
    seeds = {}
    for number, hashes in found.items():
        value, at, block = map(np.concatenate, zip(*hashes, strict=True))
        order = np.argsort(value, kind="stable")
        seeds[number] = value[order], at[order], block[order]
    block_item, block_at, block_start = np.array(blocks, dtype=np.int64).reshape(-1, 3).T
    lengths = np.array([len(ids) for ids in coded], dtype=np.int64)
    joined = np.concatenate(parts).astype(np.int32)
    return Index(vocabulary, item_ids, coded, seeds, joined, block_item, block_at, block_start, lengths, tiny)


def benchmark_slices(benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark in parts of a bounded size.  Texts without words are left out."""
    held, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").distinct().toLocalIterator():
        own = words(text)
        if own:
            held.append((item_id, own))
            size += len(own)
        if size >= SLICE_WORDS:
            yield build_index(held)
            held, size = [], 0
    if held:
        yield build_index(held)


def _passages(ids: np.ndarray, starts: np.ndarray, index: Index) -> Iterator[np.ndarray]:
    """Rows, items, and the positions in ``ids`` where the items would start,
    that agree in enough words of some window."""
    around = np.arange(REACH) - BEFORE
    for number, (seeds, seed_at, seed_block) in index.seeds.items():
        place, value = _seeds(ids, MASKS[number], number)
        low, high = (np.searchsorted(seeds, value, side) for side in ("left", "right"))
        place, low, many = place[high > low], low[high > low], (high - low)[high > low]
        ends = np.cumsum(many)
        for first in range(0, int(many.sum()), HITS):
            hit = np.arange(first, min(first + HITS, ends[-1]))
            at = np.searchsorted(ends, hit, "right")
            seed = low[at] + hit - ends[at] + many[at]
            # Neighbouring seeds of one alignment are compared once.
            block, inside = seed_block[seed], seed_at[seed] % WINDOW
            start, block = np.divmod(np.unique((place[at] - inside) * len(index.block_at) + block), len(index.block_at))
            same = index.words[index.block_start[block][:, None] + around] == ids[start[:, None] + around]
            sums = np.cumsum(same, axis=1, dtype=np.int16)
            most = np.maximum(sums[:, WINDOW - 1], (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1))
            item = index.block_item[block]
            near = most >= MIN_SHARE * np.minimum(WINDOW, index.lengths[item])
            # A block with a seed in a text starts fewer than WINDOW words before it.
            row = np.searchsorted(starts, start + WINDOW - 1, "right") - 1
            yield np.stack([row, item, start - index.block_at[block]])[:, near]


def _coded(texts: Iterable[str | None], index: Index) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Word numbers of all texts with gaps between, where each text starts, and
    ``(row, item)`` of texts that are an item too short for seeds."""
    gap = np.zeros(REACH, dtype=np.int64)
    parts, starts, at, tiny = [gap], [], REACH, []
    for row, text in enumerate(texts):
        own = words(text)
        ids = np.fromiter(map(index.vocabulary.get, own, repeat(0)), np.int64, len(own))
        if len(own) < SHORT_ITEM:
            tiny += [(row, item) for item in index.tiny.get(tuple(ids.tolist()), ())]
        starts.append(at)
        parts += [ids, gap]
        at += len(own) + REACH
    return np.concatenate(parts), np.array([*starts, at]), tiny


def leaking_rows(texts: Iterable[str | None], index: Index) -> set[int]:
    """The rows whose texts repeat a passage of any item."""
    ids, starts, tiny = _coded(texts, index)
    rows = {row for row, _ in tiny}
    for row, _, _ in _passages(ids, starts, index):
        rows.update(row.tolist())
    return rows


def leaks_in(texts: Iterable[str | None], index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """``(row, item, first word, words compared, words equal)`` of each item
    that a text repeats.  The first word is negative where the text starts
    inside the item."""
    ids, starts, tiny = _coded(texts, index)
    for row, item in tiny:
        yield row, item, 0, len(index.items[item]), len(index.items[item])
    placed = {found for part in _passages(ids, starts, index) for found in zip(*part.tolist(), strict=True)}
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row, item, offset in placed:
        own = index.items[item]
        first, end = max(offset, int(starts[row])), min(offset + len(own), int(starts[row + 1]) - REACH)
        equal = int((ids[first:end] == own[first - offset : end - offset]).sum())
        found = (equal, offset - int(starts[row]), end - first)
        best[row, item] = max(best.get((row, item), found), found)
    for (row, item), (same, offset, compared) in best.items():
        yield row, item, offset, compared, same


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, words, equal_words)`` for every
    benchmark item of which a document repeats a passage.

    A passage is the whole item or any 20 of its words in a row, with at least
    80% of them in place.  An item of fewer than five words is no evidence
    inside a text, and counts where a text is nothing else.  Null and empty texts
    hold none.
    """
    found = None
    for index in benchmark_slices(benchmark):

        def search(batches: Iterable[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    rows = list(leaks_in(part.column("text").to_pylist(), index))
                    columns = [part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))]
                    columns += [pa.array([index.item_ids[r[1]] for r in rows], pa.int64())]
                    columns += [pa.array([r[i] for r in rows], pa.int64()) for i in (2, 3, 4)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "first_word", "words", "equal_words"])

        schema = "doc_id long, item_id long, first_word long, words long, equal_words long"
        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        none = docs.select("doc_id").where("false")
        return none.selectExpr("doc_id", *[f"0L as {c}" for c in ("item_id", "first_word", "words", "equal_words")])
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage."""
    for index in benchmark_slices(benchmark):

        def clean(batches: Iterable[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            text = text_at
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    keep = np.ones(part.num_rows, dtype=bool)
                    keep[list(leaking_rows(part.column(text).to_pylist(), index))] = False
                    yield part.filter(pa.array(keep))

        text_at = docs.columns.index("text")
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
