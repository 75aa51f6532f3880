"""Mixing sources to target weights by fitting a word budget exactly.

Every source gets a target number of words.  Whole repetitions of the source
cover most of it; the rest is a subset-sum problem over the number of documents
of each exact length, solved per source with a bounded-knapsack table.  The
documents of a length are then chosen in a seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.columns import unused_names, word_count
from sensorflow.llm.ordering import running_total
from sensorflow.operators.joins import broadcast_if_small
from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Words left to the knapsack table after the proportional share of each length.
TABLE_WORDS = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from one row per document (``source``, ``size``).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    total number of words.  A target above three times its source's words stops
    there and the excess is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_total(
        totals.withColumn("all", F.lit("")).withColumn("one", F.lit(1)), "all", [F.isnull("source"), "source"], "one", "rank"
    )
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    weighed = materialize(ranked.select("source", "source_size", weight.alias("weight")))
    whole = weighed.agg(F.sum("source_size")).first()[0] or 0
    most, rate, stopped = MAX_REPEATS * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * F.lit(rate) >= most
        row = weighed.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if row[0] == stopped or not row[2]:
            break
        stopped, rate = row[0], (whole - (row[1] or 0)) / row[2]
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(rate), most.cast("double")).alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole repetitions of a source, and how many documents of each size to
    take once more, so that the words taken come as near ``target`` from below
    as the sizes allow."""
    total = int((sizes * counts).sum())
    extra = np.zeros(len(sizes), dtype=np.int64)
    repeats = min(MAX_REPEATS, int(target // total)) if total else 0
    if repeats == MAX_REPEATS or not total:
        return repeats, extra
    left = max(0, round(target) - repeats * total)
    share = counts * (left / total)
    # One document of each size less than its share leaves the table room to fit.
    extra = np.where(sizes > 0, np.clip(np.floor(share).astype(np.int64) - 1, 0, counts), 0)
    left -= int((extra * sizes).sum())
    before = None
    while left > TABLE_WORDS and left != before:
        before = left
        for i in np.argsort(extra - share, kind="stable"):
            if left > TABLE_WORDS and 0 < sizes[i] <= left and extra[i] < counts[i]:
                extra[i] += 1
                left -= int(sizes[i])
    # Bit b of a table row is set when the items so far can sum to b words.
    reach, rows = 1, []
    mask = (1 << left + 1) - 1
    for i in np.argsort(-sizes, kind="stable"):
        free, size, step = int(counts[i] - extra[i]), int(sizes[i]), 1
        while free and 0 < size * step <= left and not reach >> left & 1:
            step = min(step, free)
            rows.append((i, step, reach))
            reach |= reach << size * step & mask
            free, step = free - step, step * 2
    best = reach.bit_length() - 1
    for i, step, before in reversed(rows):
        if not before >> best & 1:
            extra[i] += step
            best -= step * int(sizes[i])
    return repeats, extra


def mixing_plan(docs: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The targets by source, and the plan by source and document size:
    ``repeats`` for every document and one more for those whose seeded order
    value lies below ``cut``."""
    rows = materialize(docs.select("source", word_count(F.col("text")).alias("size"), seeded_order(docs, seed).alias("ord")))
    targets = materialize(source_targets(rows))
    histogram = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    same = histogram["source"].eqNullSafe(targets["source"])
    lengths = histogram.join(broadcast_if_small(targets), same).select(histogram["source"], "size", "docs", "target")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ignore_index=True)
        repeats, extra = fit_budget(lengths["size"].to_numpy(), lengths["docs"].to_numpy(), lengths["target"][0])
        return lengths[["source", "size", "docs"]].assign(repeats=repeats, extra=extra)

    fitted = materialize(
        lengths.groupBy("source").applyInPandas(fit, "source string, size long, docs long, repeats long, extra long")
    )
    key = F.to_json(F.struct("source", "size"))
    place = running_total(rows.withColumn("key", key).withColumn("one", F.lit(1)), "key", ["ord"], "one", "place")
    parted = broadcast_if_small(fitted.where("extra > 0 and extra < docs").select(key.alias("key"), "extra"))
    cuts = place.join(parted, "key").where("place = extra").select("key", F.col("ord").alias("cut"))
    plan = fitted.withColumn("key", key).join(cuts, "key", "left").select(
        F.col("source").alias("plan_source"), F.col("size").alias("plan_size"),
        (F.col("repeats") + F.when((F.col("extra") > 0) & (F.col("extra") == F.col("docs")), 1).otherwise(0)).alias("repeats"),
        "cut",
    )
    return targets, materialize(plan)


def seeded_order(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    Documents without words have no part in any budget and are repeated like
    their source.  Rows equal in id and text share one fate.
    """
    _, plan = mixing_plan(docs, seed)
    times, *names = unused_names(docs, "times", *plan.columns)
    plan = plan.toDF(*names)
    copies = plan[names[2]] + F.when(seeded_order(docs, seed) < plan[names[3]], 1).otherwise(0)
    same = docs["source"].eqNullSafe(plan[names[0]]) & (word_count(docs["text"]) == plan[names[1]])
    chosen = docs.join(broadcast_if_small(plan), same).withColumn(times, copies).where(F.col(times) > 0)
    return chosen.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(*docs.columns)


def mixing_report(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``
    (its source's) and ``taken``, the words the mix takes, repeats counted."""
    targets, plan = mixing_plan(docs, seed)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), seeded_order(docs, seed).alias("ord"))
    both = plan.join(broadcast_if_small(targets), plan["plan_source"].eqNullSafe(targets["source"])).drop("source")
    same = rows["source"].eqNullSafe(both["plan_source"]) & (rows["size"] == both["plan_size"])
    more = F.when(F.col("ord") < F.col("cut"), 1).otherwise(0)
    return rows.join(broadcast_if_small(both), same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("repeats") + more)).alias("taken")
    )
