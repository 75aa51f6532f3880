"""Near-duplicate embeddings through iterative quantisation.

A rotation is learned that makes the signs of the rotated principal components
balanced and close to the vectors (Gong and Lazebnik, 2011).  The signs are the
vector's binary code.  Codes are cut into substrings, and vectors whose codes
agree in a substring up to one bit meet in a bucket of its table.  Buckets are
first compared by code alone, and only rows with a near partner are looked up
again with their vectors, whose cosine in double precision decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components
from sensorflow.llm.pairs import RUN, Forest, compared_here, into_runs, pairs_in_runs, run_ends, whole_runs
from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

# Different vectors of one length that are compared pair by pair, in one task.
FEW = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_rotation(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of shape ``(dimensions, bits)`` learned from unit vectors."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    low = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(low @ rotation >= 0, 1.0, -1.0).T @ low)
        rotation = (left @ right).T
    return mean, axes @ rotation


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that very
    large and very small vectors keep their direction."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_embeddings(
    vectors: DataFrame, threshold: float = 0.95, tables: int = 4, fit_rows: int = 8192
) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``
    other rows found with a cosine of at least ``threshold``, ``component_id``,
    the smallest id connected by such links, and ``kept``.

    Null and zero vectors, and those with null or non-finite components, link
    with nothing, and vectors of different lengths don't link.  Equal vectors are
    compared once and counted as often as they occur.  Each length has a rotation
    of its own, fitted on at most ``fit_rows`` vectors; all of them are indexed and
    compared.  Beside the commonest length, those of at most ``FEW`` different
    vectors are compared pair by pair, so that odd rows don't each take an index.
    """
    rows = materialize(
        vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("vector"))
        .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    )
    classes = materialize(
        rows.where("vector is not null").groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.any_value("vector").alias("vector"))
    )
    lengths = classes.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").collect()
    few = [r.dims for r in lengths[1:] if r["count"] <= FEW]
    found = [_linked_few(classes, few, threshold)] if few or not lengths else []
    for dims in (r.dims for r in lengths if r.dims not in few):
        same = classes.where(F.size("vector") == dims)
        sample = same.orderBy("node").limit(fit_rows).select("vector").toPandas()["vector"]
        found.append(_linked(same, np.stack(sample), threshold, tables))
    found = reduce(DataFrame.unionByName, found)
    links, edges = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), found.select("a", "b")
    groups = connected_components(edges)
    grouped = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "node", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _linked_few(classes: DataFrame, lengths: list[int], threshold: float) -> DataFrame:
    """What ``_linked`` returns, by comparing all vectors of each of ``lengths``."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        vector, node, copies = unit(np.stack(frame["vector"])), frame["node"].to_numpy(), frame["copies"].to_numpy()
        left, right = np.nonzero(np.triu(vector @ vector.T >= threshold, 1))
        ends = {"a": np.r_[node[left], node[right]], "b": np.r_[node[right], node[left]]}
        return pd.DataFrame({**ends, "n": np.r_[copies[right], copies[left]]})

    few = classes.where(F.size("vector").isin(lengths))
    return materialize(few.groupBy(F.size("vector")).applyInPandas(compare, "a long, b long, n long"))


def _linked(classes: DataFrame, sample: np.ndarray, threshold: float, tables: int) -> DataFrame:
    """Links ``(a, b, n)`` between distinct vectors of one length: those that
    connect them, and the sums by ``a`` of ``n``, the links weighted by copies."""
    length = min(64, sample.shape[1])
    mean, projection = fit_rotation(unit(sample), length)
    cuts = [length * t // tables for t in range(tables + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    weights = np.left_shift(np.uint64(1), np.arange(length, dtype=np.uint64))
    # Codes of vectors at the threshold differ in about angle / pi of their bits.
    angle = np.arccos(min(threshold, 1.0)) / np.pi
    most = length * angle + 6 * np.sqrt(length * angle * (1 - angle)) + 1

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column("node").to_numpy()
            code = ((unit(np.stack(batch.column("vector").to_pandas())) - mean) @ projection >= 0) @ weights
            for table, mask in enumerate(masks):
                own = code & np.uint64(mask)
                for bit in [0, *(1 << b for b in range(cuts[table], cuts[table + 1]))]:
                    at = np.flatnonzero(own & np.uint64(bit) == 0)
                    columns = [own[at] | np.uint64(bit), node[at], code[at].view(np.int64)]
                    columns = [pa.array(c.view(np.int64)) for c in columns]
                    flags = [pa.array(np.full(len(at), table, np.int32)), pa.array(np.full(len(at), bit > 0))]
                    yield pa.RecordBatch.from_arrays([*columns, *flags], names=["cell", "node", "code", "table", "probe"])

    def first_meeting(frame: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether this bucket is the one that counts a pair: two rows with at
        most one differing bit in this substring and more in all before."""
        code, table, probe = frame["code"].to_numpy(), frame["table"].to_numpy(), frame["probe"].to_numpy()
        differ = (code[left] ^ code[right]).view(np.uint64)
        here = ~(probe[left] & probe[right]) & (np.bitwise_count(differ) <= most) & compared_here(frame, left, right)
        for earlier, mask in enumerate(masks[:-1]):
            here &= (table[left] <= earlier) | (np.bitwise_count(differ & np.uint64(mask)) > 1)
        return here

    def promising(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames):
            found = np.zeros(len(frame), dtype=bool)
            for left, right in pairs_in_runs(run_ends(frame)):
                here = first_meeting(frame, left, right)
                found[left[here]] = found[right[here]] = True
            yield frame[found]

    def rerank(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames):
            vector, node = unit(np.stack(frame["vector"])), frame["node"].to_numpy()
            copies, links = frame["copies"].to_numpy(), np.zeros(len(frame), dtype=np.int64)
            forest = Forest(len(frame))
            for left, right in pairs_in_runs(run_ends(frame)):
                here = first_meeting(frame, left, right)
                left, right = left[here], right[here]
                near = np.einsum("ij,ij->i", vector[left], vector[right]) >= threshold
                left, right = left[near], right[near]
                links[left] += copies[right]
                links[right] += copies[left]
                forest.connect(left, right)
            some = links > 0
            a, b = forest.ends()
            yield pd.DataFrame({"a": node[some], "b": node[some], "n": links[some]})
            yield pd.DataFrame({"a": node[a], "b": node[b], "n": 0})

    placed = classes.select("node", "vector").mapInArrow(cells, "cell long, node long, code long, table int, probe boolean")
    runs = into_runs(placed.withColumn("bucket", F.xxhash64("table", "cell")).drop("cell"))
    schema = runs.schema
    kept = runs.mapInPandas(promising, schema).join(classes.select("node", "copies", "vector"), "node")
    return materialize(kept.repartition(*RUN).sortWithinPartitions(*RUN).mapInPandas(rerank, "a long, b long, n long"))
