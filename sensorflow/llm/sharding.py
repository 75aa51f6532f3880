"""Shards of near-equal bytes from a k-d tree over document metadata.

A node of the tree is split along its widest metadata dimension at the weighted
median of its bytes, until every leaf is one shard.  Medians are found by
refining histograms: a pass sums the bytes of at most 4,096 key ranges per
node and keeps the range the median lies in, so no node is ever sorted or
gathered.  The driver holds one row per node, as many as there are shards.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.columns import small_table, unused_names
from sensorflow.llm.ordering import running_total
from sensorflow.settings import materialize

I32, I64 = pa.int32(), pa.int64()
DIGIT = 12
VALUE_BITS = 21
TOP = (1 << VALUE_BITS) - 1
# A cut may miss its median by this share of a shard.
TOLERANCE = 0.002


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; 1 for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def metadata_keys(docs: DataFrame) -> list[Column]:
    """Sort keys of the dimensions: bytes, lines and share of non-ASCII bytes.

    A key is the dimension's value, then a digest of the text, then one of the
    id, 21 bits each.  All dimensions are properties of the text, so equal texts
    stand together and are cut apart only where one of them outweighs a shard's
    tolerance.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    size, chars = F.octet_length(text), F.length(text)
    lines = chars - F.length(F.replace(text, F.lit("\n")))
    foreign = F.when(size > 0, (size - chars) / size * TOP).otherwise(0)
    tie = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(TOP)), VALUE_BITS).bitwiseOR(
        F.xxhash64(docs["doc_id"], text).bitwiseAND(F.lit(TOP))
    )
    return [
        F.shiftleft(F.least(v, F.lit(TOP)).cast("long"), 2 * VALUE_BITS).bitwiseOR(tie) for v in (size, lines, foreign)
    ]


def split_tree(points: DataFrame, shards: int) -> list[list[tuple[int, int, int, int]]]:
    """The cuts of each level as ``(node, dimension, key, right node)``, from
    ``points`` with a ``bytes`` column and key columns ``k0``, ``k1``, ...

    A node is named by its first shard; rows whose key is at or above the cut go
    to the right node and the others keep the node's name.
    """
    dims = [c for c in points.columns if c.startswith("k")]
    points = materialize(points.withColumn("node", F.lit(0)))
    leaves, levels, spans = {0: shards}, [], None
    while any(n > 1 for n in leaves.values()):
        ends = [f(F.shiftrightunsigned(k, 2 * VALUE_BITS)) for k in dims for f in (F.min, F.max)]
        stats = {r[0]: r[1:] for r in points.groupBy("node").agg(F.sum("bytes"), *ends).collect()}
        wide = {n: [s[2 + 2 * d] - s[1 + 2 * d] for d in range(len(dims))] for n, s in stats.items()}
        spans = spans or [max(w, 1) for w in wide.get(0, [1] * len(dims))]
        search = {}
        for node, count in leaves.items():
            if count > 1 and node in stats:
                dim = max(range(len(dims)), key=lambda d: wide[node][d] / spans[d])
                want = stats[node][0] * (count // 2) / count
                search[node] = [dim, 3 * VALUE_BITS, 0, want, TOLERANCE * stats[node][0] / count]
        widest = {node: s[0] for node, s in search.items()}
        cuts = _medians(points, search)
        level = [(node, widest[node], key, node + leaves[node] // 2) for node, key in cuts.items()]
        levels.append(level)
        leaves = {
            child: count
            for node, total in leaves.items()
            for child, count in ((node, total // 2), (node + total // 2, total - total // 2))
            if count
        }
        points = materialize(_descend(points, level, "node", [F.col(k) for k in dims]))
    return levels


def _medians(points: DataFrame, search: dict[int, list]) -> dict[int, int]:
    """For each node ``[dimension, bits, prefix, bytes wanted below, tolerance]``,
    the key below which about the wanted bytes lie."""
    cuts = {}
    while search:
        rows = [(n, d, bits, prefix, _low_end(bits), want) for n, (d, bits, prefix, want, _) in search.items()]
        types = {"node": I32, "dim": I32, "bits": I32, "prefix": I64, "low": I32, "want": pa.float64()}
        state = F.broadcast(small_table(points.sparkSession, rows, **types))
        keys = F.array(*[c for c in points.columns if c.startswith("k")])
        inside = points.join(state, "node").withColumn("key", F.get(keys, "dim")).where(
            F.expr("shiftrightunsigned(key, bits)") == F.col("prefix")
        )
        bin_ = F.expr("shiftrightunsigned(key, low)").alias("bin")
        bins = inside.groupBy("node", "want", bin_).agg(
            F.sum("bytes").alias("bytes"), F.min("key").alias("least"), F.max("key").alias("most")
        )
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        crossed = bins.withColumn("upto", upto).where("upto >= want")
        first = crossed.groupBy("node").agg(F.min(F.struct("bin", "bytes", "upto", "least", "most")).alias("b")).select("node", "b.*").collect()
        for node, at, size, total, least, most in first:
            dim, bits, _, wanted, slack = search.pop(node)
            low, below = _low_end(bits), total - size
            if least == most or size <= slack:
                cuts[node] = most + 1 if total - wanted <= wanted - below else least
            else:
                search[node] = [dim, low, at, wanted - below, slack]
    return cuts


def _low_end(bits: int) -> int:
    """Low end of the digit below ``bits``; digits do not cross the parts of a key."""
    return max(bits - DIGIT, (bits - 1) // VALUE_BITS * VALUE_BITS)


def _descend(docs: DataFrame, level: list, node: str, keys: list[Column]) -> DataFrame:
    """Move every row of ``docs`` one level down the tree."""
    if not level:
        return docs
    names = unused_names(docs, "cut_node", "cut_dim", "cut_key", "cut_right")
    cuts = F.broadcast(small_table(docs.sparkSession, level, **dict(zip(names, (I32, I32, I64, I32), strict=True))))
    moved = F.when(F.get(F.array(*keys), F.col(names[1])) >= F.col(names[2]), F.col(names[3])).otherwise(F.col(node))
    return docs.join(cuts, docs[node] == cuts[names[0]], "left").withColumn(node, moved).drop(*names)


def shard_documents(docs: DataFrame, shards: int = 8, column: str = "shard") -> DataFrame:
    """``docs`` with the number of its shard, 0 to ``shards - 1``, in ``column``,
    which gets leading underscores where ``docs`` has a column of that name.

    Null texts weigh one byte.  An empty table stays empty.  Shards differ in
    bytes by the tolerance and by at most the largest document.
    """
    (column,) = unused_names(docs, column)
    keys = unused_names(docs, "key_bytes", "key_lines", "key_foreign")
    keyed = docs.select("*", *[k.alias(n) for k, n in zip(metadata_keys(docs), keys, strict=True)], F.lit(0).alias(column))
    points = keyed.select(byte_size(keyed["text"]).alias("bytes"), *[F.col(n).alias(f"k{i}") for i, n in enumerate(keys)])
    levels = split_tree(points, shards)
    columns = [F.col(n) for n in keys]
    return reduce(lambda df, level: _descend(df, level, column, columns), levels, keyed).drop(*keys)


def shard_slots(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, its gapless position in the shard by id."""
    placed = shard_documents(docs.select("doc_id", "text"), shards)
    text = F.coalesce("text", F.lit(""))
    narrow = placed.select("doc_id", byte_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), "shard")
    keyed = narrow.withColumn("group", F.col("shard").cast("string")).withColumn("one", F.lit(1))
    return running_total(keyed, "group", ["doc_id", "text_crc32"], "one", "slot").drop("group", "one")
