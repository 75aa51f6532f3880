"""Licence notices in documents, found with MinHash bands over text windows.

Texts are cut into overlapping windows of four five-word shingles, three apart,
so that any two neighbouring shingles share a window.  A window's MinHash value
in each of 24 bands is joined with those of the notices' pairs of shingles.  A
window that holds a notice's pair shares half of its shingles and is missed with
probability 2^-24.  The words around a retrieved window are then compared with the
notice exactly: enough shingles must match, and among them every number of the
notice, which tells one version of a licence from the next.  Where notices overlap,
the one that matches best counts.  Notices of at most five words have no pair; every
run of as many words is joined with them, which misses none.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.joins import broadcast_if_small

SHINGLE = 5
WINDOW = 4
STRIDE = 3
BANDS = 24
MIN_CONTAINED = 0.8
# Words within which two windows are held to show the same passage.
NEAR = WINDOW + SHINGLE


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; a null text has none."""
    trimmed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[^\p{L}\p{N}]+", "")
    return F.split(trimmed, r"[^\p{L}\p{N}]+")


def shingles(own: Column) -> Column:
    """The distinct five-word shingles of an array of words; fewer words are one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(own) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda s: F.array_join(F.slice(own, s, SHINGLE), " ")))


def _windows(rows: DataFrame, width: int, step: int) -> DataFrame:
    """A row per window and band with its MinHash ``value``, from the words
    ``own``: the smallest of the window's shingles by a hash of the band's own."""
    word = F.transform("own", lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.greatest(F.size("own") - SHINGLE, F.lit(0)))
    shingle = F.transform(starts, lambda i: F.xxhash64(*[F.get("word", i + k) for k in range(SHINGLE)]))
    hashed = rows.withColumn("word", word).withColumn("hashes", shingle).drop("word")
    last = F.greatest(F.size("hashes") - width + step - 1, F.lit(0))
    placed = hashed.withColumn("at", F.explode(F.sequence(F.lit(0), last, F.lit(step))))
    banded = placed.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    hashes = [F.get("hashes", F.col("at") + i) for i in range(width)]
    value = F.least(*[F.when(h.isNotNull(), F.xxhash64(h, "band")) for h in hashes])
    return banded.withColumn("value", value).drop("hashes")


def _runs(rows: DataFrame, lengths: Sequence[int], firsts: Sequence[str] | None = None) -> DataFrame:
    """A row per run of ``lengths`` words in ``own``, with its hash as ``value``
    and its length, negated, as ``band``.  Only runs that begin with one of the
    words ``firsts``, if they are given."""
    hashed = rows.withColumn("word", F.transform("own", lambda w: F.xxhash64(w)))
    places = F.sequence(F.lit(0), F.size("own") - 1)
    if firsts is not None:
        places = F.filter(places, lambda i: F.get("own", i).isin(list(firsts)))
    placed = hashed.withColumn("at", F.explode(places))
    banded = placed.withColumn("band", F.explode(F.array(*[F.lit(-n) for n in lengths]).cast("array<int>")))
    value = F.lit(None).cast("long")
    for n in lengths:
        run = F.xxhash64(*[F.get("word", F.col("at") + k) for k in range(n)])
        value = F.when(F.col("band") == -n, run).otherwise(value)
    return banded.withColumn("value", value).drop("word")


def notice_bands(notices: DataFrame) -> DataFrame:
    """Band values of each pair of neighbouring shingles of ``notices``
    (``license``, ``notice``), and the hashes of those of one shingle or less."""
    own = notices.select("license", words(F.col("notice")).alias("own")).where("size(own) > 1 or own[0] != ''")
    numbers = F.array_distinct(F.filter("own", lambda w: w.rlike("[0-9]"))).alias("numbers")
    rows = own.select("license", "own", shingles(F.col("own")).alias("known"), F.size("own").alias("long"), numbers)
    pairs = _windows(rows.where(F.col("long") > SHINGLE), 2, 1).drop("own", "at")
    short = _runs(rows.where(F.col("long") <= SHINGLE), range(1, SHINGLE + 1)).where("band = -long").drop("own", "at")
    return pairs.unionByName(short).distinct()


def license_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``(doc_id, license, contained, first_word)`` for every licence of which a
    document holds at least 80% of a notice's shingles and all of its numbers,
    unless another notice matches the same passage better.

    ``first_word`` is the first window, or short notice, that found it.  Repeated
    rows give one result; null and empty texts, and empty notices, give none.
    """
    bands = notice_bands(notices)
    short = bands.where("band < 0").select("band", F.substring_index(F.get("known", F.lit(0)), " ", 1).alias("first")).distinct().collect()
    lengths, firsts = sorted({-r.band for r in short}), sorted({r.first for r in short})
    own = docs.select("doc_id", words(F.col("text")).alias("own"))
    start = F.greatest(F.col("at") - F.col("long"), F.lit(0))
    around = F.slice("own", start + 1, 2 * F.col("long") + WINDOW + SHINGLE)
    run = F.slice("own", F.col("at") + 1, F.col("long"))

    def hits(found: DataFrame, known: DataFrame, near: Column) -> DataFrame:
        held = F.array_intersect(shingles(near), F.col("known"))
        # A single-element array, so that the comparison runs once.
        share = F.transform(F.array(held), lambda h: F.when(
            F.forall("numbers", lambda n: F.exists(h, lambda s: F.array_contains(F.split(s, " "), n))), F.size(h) / F.size("known")
        ).otherwise(0.0))[0]
        joined = found.join(broadcast_if_small(known), ["band", "value"])
        return joined.select("doc_id", "license", "at", share.alias("share"))

    # Joined one by one: a union of the rows before would copy their document's words.
    found = hits(_windows(own, WINDOW, STRIDE), bands.where("band > 0"), around)
    if lengths:
        found = found.unionByName(hits(_runs(own, lengths, firsts), bands.where("band < 0"), run))
    # Filtering after the aggregate keeps the comparison out of the join, which
    # then streams over windows without copying their document's words.
    placed = found.groupBy("doc_id", "license", "at").agg(F.max("share").alias("share")).where(F.col("share") >= MIN_CONTAINED)
    passage = Window.partitionBy("doc_id").orderBy("at").rangeBetween(-NEAR, NEAR)
    best = placed.withColumn("most", F.max("share").over(passage)).where("share = most")
    return best.groupBy("doc_id", "license").agg(F.max("share").alias("contained"), F.min("at").alias("first_word"))
