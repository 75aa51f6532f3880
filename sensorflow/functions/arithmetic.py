"""The truncated window average."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_average(temp_sum: Column | str, temp_count: Column | str) -> Column:
    """``temp_sum / temp_count`` in integers, truncated toward zero, as a double.

    47/2 gives 23.0 and -7/2 gives -3.0; it is neither the mean nor the floor.
    An empty accumulator averages to 0.0.  ``div`` truncates toward zero, so
    -1/2 yields 0 and the double is never -0.0.
    """
    s = F.col(temp_sum) if isinstance(temp_sum, str) else temp_sum
    c = F.col(temp_count) if isinstance(temp_count, str) else temp_count
    return F.when(c == 0, F.lit(0.0)).otherwise(int_div(s, c).cast("double"))


def int_div(dividend: Column, divisor: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``)."""
    return F.call_function("div", dividend.cast("bigint"), divisor.cast("bigint"))
