"""Windowed analytics on keyed sensor readings, built on Spark DataFrames.

The library reads JSON temperature readings from a message topic (a live
Kafka topic or a Parquet archive of one), validates every payload, and
computes per-key averages over tumbling event-time windows.  Late readings
are judged the way a per-partition stream processor judges them: against the
highest event time seen so far in the same topic partition, in offset order.
Window averages are integer quotients truncated toward zero, and a window
alerts when its average is strictly above a threshold.

Layout:

* ``sources``    -- topic archive and Kafka readers, bookkeeping tables.
* ``functions``  -- column expressions (UTF-8 text, payload decoding, time
  arithmetic, the truncated average).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- complete jobs over a folder of tables, one per report.
* ``streaming``  -- checkpointed Structured Streaming jobs.
"""

from sensorflow.settings import JobSettings

__all__ = ["JobSettings"]
