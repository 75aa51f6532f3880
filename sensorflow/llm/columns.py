"""Small column helpers of the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many leading underscores as it takes to differ
    from the columns of ``df``."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def small_table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """A few driver-side rows as a local relation, which needs no Spark job."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return spark.createDataFrame(pa.table({n: pa.array(c, t) for c, (n, t) in zip(columns, types.items(), strict=True)}))
