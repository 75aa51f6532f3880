"""SimHash near-duplicates through a grid of segment bit counts.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped
to its number of set bits.  The Manhattan distance of two such count vectors
never exceeds the number of bits in which the fingerprints differ.  With the
segments in ``parts`` equal parts, two fingerprints within ``max_bits`` differ
by at most one in the counts of some part, so they share a grid cell when each
fingerprint stands in its own cell of every part and in the cells one step up.
Fingerprints that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.columns import unused_names
from sensorflow.llm.components import connected_components
from sensorflow.llm.pairs import Forest, into_runs, pairs_in_runs, run_ends, whole_runs
from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

SEGMENTS = 32


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text as a long.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    shingle of ``shingle_words`` words counts as often as it occurs.  A text
    with fewer words is one shingle; a text without words, or a null, is zero.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text.cast("binary"), F.lit(b"")))


def _simhash(text: bytes, n: int) -> int:
    words = bytes(text).lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    if len(words) < n:
        words = [b" ".join(words)]
        n = 1
    hashes = np.array([hashed(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(n)), strict=False)], "<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def grid_cells(node: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grid cells of fingerprints: positions in ``node`` and cell keys, for
    each part its own cell and the cells one step up in one segment."""
    low = np.uint64(0x5555555555555555)
    even, odd = node & low, node >> np.uint64(1) & low
    counts = (even & odd) << np.uint64(1) | (even ^ odd)
    parts = (max_bits + 2) // 2
    for part in range(parts):
        segments = range(part * SEGMENTS // parts, (part + 1) * SEGMENTS // parts)
        own = counts & np.uint64(sum(3 << 2 * s for s in segments))
        salt = np.uint64(0x9E3779B97F4A7C15 * (part + 1) % (1 << 64))
        yield np.arange(len(node)), own ^ salt
        for s in segments:
            at = np.flatnonzero((counts >> np.uint64(2 * s) & np.uint64(3)) < 2)
            yield at, own[at] + np.uint64(1 << 2 * s) ^ salt


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct longs ``node`` which
    differ in at most ``max_bits`` bits, directly or through each other.

    A cell's rows are linked into trees, so a dense group costs one link per
    fingerprint and not one per pair.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            for at, cell in grid_cells(node.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(node[at])], names=["bucket", "node"])

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames):
            node = frame["node"].to_numpy()
            forest = Forest(len(node))
            for left, right in pairs_in_runs(run_ends(frame)):
                near = np.bitwise_count((node[left] ^ node[right]).view(np.uint64)) <= max_bits
                forest.connect(left[near], right[near])
            left, right = forest.ends()
            yield pd.DataFrame({"a": node[left], "b": node[right]})

    cells = fingerprints.select("node").mapInArrow(place, "bucket long, node long")
    return into_runs(cells).mapInPandas(link, "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id``
    (the smallest ``doc_id`` connected through fingerprints that differ in at
    most ``max_bits`` bits), ``component`` (the component's smallest
    fingerprint) and ``text_hash``.

    Texts without words have fingerprint zero and are linked like any other.
    Repeated ids stay separate rows; a component in which no row has an id has
    a null id.  An empty table gives an empty result.
    """
    marked = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("node"))
    )
    classes = materialize(marked.groupBy("node").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(fingerprint_links(classes, max_bits))
    linked = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = linked.join(first, "component").select("node", "component", "component_id")
    return marked.join(named, "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id", "component", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of every component: the one with the smallest id, and
    among rows that share this id the one with the smallest text hash.  Rows
    without an id stay only where no other member has one."""
    groups = simhash_components(docs, shingle_words, max_bits)
    copies = groups.groupBy("component", "doc_id", "text_hash").count()
    first = copies.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "count")).alias("k"))
    kid, khash, kcopies = unused_names(docs, "kept_id", "kept_hash", "kept_copies")
    kept = first.select(F.col("k.doc_id").alias(kid), F.col("k.text_hash").alias(khash), F.col("k.count").alias(kcopies))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept[kid]) & (F.xxhash64(docs["text"]) == kept[khash]))
    once, repeated = found.where(F.col(kcopies) == 1), found.where(F.col(kcopies) > 1).dropDuplicates([kid, khash])
    return once.unionByName(repeated).select(*docs.columns)
