"""Column expressions used by the operators; all of them run inside the JVM."""

from sensorflow.functions.arithmetic import truncated_average
from sensorflow.functions.payload import decode_payload
from sensorflow.functions.text import hex_lower, is_utf8, utf8_text
from sensorflow.functions.time import (
    floor_to_micros,
    utc_date,
    utc_instant,
    window_bounds,
)

__all__ = [
    "decode_payload",
    "floor_to_micros",
    "hex_lower",
    "is_utf8",
    "truncated_average",
    "utc_date",
    "utc_instant",
    "utf8_text",
    "window_bounds",
]
