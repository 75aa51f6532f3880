"""Merkle manifest of a dataset: a hash for every row, every group and the whole.

Each row is a leaf.  A group's leaves, in order, are hashed in runs of
``fanout`` until one node, its subroot, remains; the subroots make one more tree,
whose top is the root.  A row's proof holds the hashes it takes to get from its
leaf to the root, so a copy of the row can be checked without the dataset.

The tree is built by pivots: conditional aggregates spread the nodes below a
parent into slot columns, hashing the joined columns gives the parent, and
leaving out a node's own column gives its siblings.  One pivot takes several
levels at once, so a tree of a billion rows needs eight of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.ordering import running_total
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.settings import materialize

FANOUT = 2
# Slot columns of a pivot at most, if a parent has no more children than this.
SLOTS = 16
PROOF = "array<struct<left: string, right: string>>"


def field_text(value: Column) -> Column:
    """A value as UTF-8 byte count, colon and text; ``-`` for a null.  No two
    lists of fields give the same text when they are joined."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(*fields: Column) -> Column:
    """The leaf of a row: SHA-256, in hex, of its fields."""
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash over all siblings of a proof, from leaf to root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def merkle_manifest(leaves: DataFrame, leaf: str, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with the columns ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column of row hashes.  The rows of each ``group`` (text;
    null is a group, and the first one) stand in the order of ``order``, nulls
    first, equal ones by their leaf; repeated rows are leaves of their own.  An
    existing column named ``subroot``, ``root`` or ``proof`` is replaced.  An
    empty table gives an empty manifest.
    """
    kept = leaves.drop("subroot", "root", "proof")
    # Bytewise order of a tree's name is that of the groups, with null first.
    named = kept.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.col(order).alias("order"),
        F.col(leaf).alias("hash"),
    )
    placed, groups, subroots = _forest(named, ["order", "hash"], fanout)
    top = subroots.select("hash", F.col("tree").alias("group"), F.lit("").alias("tree"))
    trees, whole, root = _forest(top, ["group"], fanout)
    start = root.select("tree", F.lit(0).alias("at"), F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _descend(trees, whole, start, fanout).select(
        F.col("group").alias("tree"), F.lit(0).alias("at"), F.col("hash").alias("subroot"), "root", "proof"
    )
    return _descend(placed, groups, tops, fanout).select("row.*", "subroot", "root", "proof")


def _forest(nodes: DataFrame, order: list[str], fanout: int) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Number the nodes (``tree``, ``hash``) of each tree as ``at``, and grow the trees."""
    placed = materialize(running_total(nodes.withColumn("one", F.lit(1)), "tree", order, "one", "at").drop("one"))
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    return placed, *_grow(placed.select("tree", "at", "hash"), sizes, fanout)


def _levels(fanout: int) -> int:
    """Tree levels that one pivot builds: it has ``fanout`` to this power slot columns."""
    return max(n for n in range(1, SLOTS) if n == 1 or fanout**n <= SLOTS)


def _grow(nodes: DataFrame, sizes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The pivoted levels of all trees, lowest first, and each tree's top hash.

    ``nodes`` has ``tree``, ``at`` (from 0) and ``hash``; ``sizes`` has the number
    of nodes of each tree.
    """
    levels, pivots = _levels(fanout), []
    width = fanout**levels
    largest = sizes.agg(F.max("size")).first()[0] or 0
    rows = nodes.join(broadcast_if_small(sizes), "tree")
    while largest > 1:
        slot = F.col("at") % width
        spread = rows.groupBy("tree", F.call_function("div", F.col("at"), F.lit(width)).alias("at")).agg(
            F.max("size").alias("size"), *[F.max(F.when(slot == i, F.col("hash"))).alias(f"slot_{i}") for i in range(width)]
        )
        for level in range(1, levels + 1):
            spread = spread.withColumns(_parents(level, fanout))
        pivots.append(materialize(spread))
        left = F.ceil(F.col("size") / F.lit(width)).cast("long")
        rows = pivots[-1].select("tree", "at", F.col(_node(levels, 0)).alias("hash"), left.alias("size"))
        largest = -(-largest // width)
    return pivots, rows.select("tree", "hash")


def _node(level: int, i: int) -> str:
    return f"level_{level}_{i}" if level else f"slot_{i}"


def _run(level: int, i: int, fanout: int) -> list[int]:
    """The nodes of a level that share a parent with node ``i``."""
    first = i - i % fanout
    return list(range(first, first + fanout))


def _several(level: int, fanout: int) -> Column:
    """Whether a tree has more than one node at a level of its pivot."""
    return F.col("size") > fanout**level


def _parents(level: int, fanout: int) -> dict[str, Column]:
    """The nodes of a level from those below.  A node that is alone in its tree
    is the top and stays as it is."""
    made = {}
    for i in range(fanout ** (_levels(fanout) - level)):
        below = [F.col(_node(level - 1, j)) for j in _run(level - 1, i * fanout, fanout)]
        parent = F.when(below[0].isNotNull(), F.sha2(F.concat_ws("", *below), 256))
        made[_node(level, i)] = F.when(_several(level - 1, fanout), parent).otherwise(below[0])
    return made


def _siblings(slot: int, fanout: int) -> Column:
    """The proof of one slot up to the top of its pivot."""
    steps = []
    for level in range(_levels(fanout)):
        own = slot // fanout**level
        run = _run(level, own, fanout)
        left, right = ([F.col(_node(level, i)) for i in run if keep(i)] for keep in (lambda i: i < own, lambda i: i > own))
        step = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        steps.append(F.when(_several(level, fanout), step))
    return F.array_compact(F.array(*steps))


def _descend(nodes: DataFrame, pivots: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the other columns of their tree's row in ``tops``, whose
    ``proof`` grows by the siblings met on the way down."""
    width = fanout ** _levels(fanout)
    for level in reversed(range(len(pivots))):
        pivot, below = pivots[level], pivots[level - 1] if level else nodes
        known = pivot.join(tops, ["tree", "at"])
        options = F.array(*[_siblings(i, fanout) for i in range(width)])
        above = known.select("tree", F.col("at").alias("_above"), *tops.drop("tree", "at").columns, options.alias("_options"))
        places = below if below is nodes else below.select("tree", "at")
        joined = places.withColumn("_above", F.call_function("div", F.col("at"), F.lit(width))).join(above, ["tree", "_above"])
        own = F.get("_options", (F.col("at") % width).cast("int"))
        tops = joined.withColumn("proof", F.concat(own, "proof")).drop("_above", "_options")
    return tops if pivots else nodes.join(tops, ["tree", "at"])
