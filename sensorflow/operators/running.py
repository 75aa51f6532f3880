"""Running aggregates in offset order that scale past one task per group.

A running maximum or sum over one topic partition in offset order is a window
function partitioned by that partition.  Spark would run it in one task per
partition, and a partition can hold a large share of the topic.  Here the
offsets of a partition are cut into fixed-size blocks:

1. inside each block, a window function computes the running value;
2. per block, an aggregate computes the block total (a small table);
3. over the block totals, a window function computes, for each block, the
   total of all earlier blocks of the same group (the carry);
4. the carry is joined back on (group, block) and combined with step 1.

The result is exact for any block size.  Steps 1 and 2 read input that is
already hash-partitioned by (partition, block), so they add no shuffle; the
carry table has one row per group and block and is joined back either by
broadcast (when adaptive execution measures it small) or by a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.sources.topic import OFFSET_BLOCK

# Supported running aggregates and how a carry combines with a block-local value.
_KINDS = ("max", "sum", "count")


def _agg(kind: str, value: Column) -> Column:
    if kind == "max":
        return F.max(value)
    if kind == "sum":
        return F.sum(value)
    return F.count(value)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "max":
        return F.greatest(local, carry)
    return local + F.coalesce(carry, F.lit(0))


def running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[tuple[str, str, Column | str]],
    order_col: str = "offset",
    block_col: str = OFFSET_BLOCK,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over ``group_cols`` in ``order_col`` order.

    ``measures`` holds ``(output column, kind, value)`` with kind ``max``,
    ``sum`` or ``count``; each output covers the rows of the same group up to
    and including the current one (only the earlier ones when ``inclusive``
    is false).  ``block_col`` must be a function of ``order_col`` that does
    not decrease with it (such as ``offset div n``).
    """
    for _, kind, _ in measures:
        if kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    groups = list(group_cols)
    values = {name: (F.col(v) if isinstance(v, str) else v) for name, _, v in measures}

    within = (
        Window.partitionBy(*groups, block_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    local = df
    for name, kind, _ in measures:
        local = local.withColumn(f"_local_{name}", _agg(kind, values[name]).over(within))

    totals = df.groupBy(*groups, block_col).agg(
        *[_agg(kind, values[name]).alias(f"_total_{name}") for name, kind, _ in measures]
    )
    earlier = Window.partitionBy(*groups).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    carry_aggs = {"max": F.max, "sum": F.sum, "count": F.sum}
    carry = totals.select(
        *groups,
        block_col,
        *[
            carry_aggs[kind](f"_total_{name}").over(earlier).alias(f"_carry_{name}")
            for name, kind, _ in measures
        ],
    )

    # Every block of the input has a row in the carry table (its carry may be
    # NULL), so an inner join keeps all rows; it also lets Spark infer the same
    # filters on both sides and reuse one shuffle of the input for both.
    joined = local.join(carry, on=[*groups, block_col], how="inner")
    out = joined
    for name, kind, _ in measures:
        out = out.withColumn(name, _combine(kind, F.col(f"_local_{name}"), F.col(f"_carry_{name}")))
    return out.drop(*[f"_local_{n}" for n, _, _ in measures], *[f"_carry_{n}" for n, _, _ in measures])


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    output: str,
    order_col: str = "offset",
    block_col: str = OFFSET_BLOCK,
) -> DataFrame:
    """Add ``output``: ``value`` of the previous row of the same group in ``order_col`` order.

    Inside a block this is ``lag``; the first row of a block takes the last row
    of the nearest earlier non-empty block, found over the one-row-per-block
    table of block tails.  ``value`` is evaluated with the order column, so
    pass a struct to carry several columns.
    """
    groups = list(group_cols)
    row = F.struct(F.col(order_col).alias("_o"), value.alias("_v"))
    within = Window.partitionBy(*groups, block_col).orderBy(order_col)
    local = df.withColumn("_prev_local", F.lag(row).over(within))
    tails = df.groupBy(*groups, block_col).agg(F.max(row).alias("_tail"))
    earlier = Window.partitionBy(*groups).orderBy(block_col)
    carry = tails.select(*groups, block_col, F.lag("_tail").over(earlier).alias("_prev_block"))
    joined = local.join(carry, on=[*groups, block_col], how="inner")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_block"))
    return joined.withColumn(output, prev["_v"]).withColumn(f"{output}_{order_col}", prev["_o"]).drop(
        "_prev_local", "_prev_block"
    )
