"""Validation and binding of the JSON reading payload.

A payload is bound to two 32-bit integers, ``temperature`` and ``humidity``,
with the defaults and coercions of a standard JSON object binder:

* a field that is missing, JSON ``null`` or blank text is 0;
* a JSON number is truncated toward zero (23.9 -> 23, -3.9 -> -3, 2.5e1 -> 25);
* quoted text holding an optionally signed integer is that integer;
* a repeated field keeps its last value;
* white space, and anything after the closing brace, is ignored.

A payload that cannot be bound gets a reason, the first that applies:

* ``null_payload``  -- the record value is NULL (a tombstone);
* ``malformed``     -- not one complete JSON object with double-quoted names
  (truncated, an array, single quotes, the literal ``null``, empty);
* ``unknown_field`` -- a top-level name other than exactly ``temperature``
  and ``humidity`` (case matters);
* ``bad_value``     -- a field that is text other than an integer or blank, a
  boolean, an object or array, or a number outside the 32-bit range.

Everything is built from ``from_json``, ``json_object_keys`` and casts, so
decoding stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of the reading payload, in the order they are bound.
PAYLOAD_FIELDS = ("temperature", "humidity")

# Reject reasons, in the order they are tested.
REASONS = ("null_payload", "malformed", "unknown_field", "bad_value")

_CORRUPT = "_corrupt_payload"

# Every field read as text: numbers keep their JSON spelling, strings lose
# their quotes, and a value that is not an object makes the record corrupt.
_AS_TEXT_SCHEMA = ", ".join(f"{f} STRING" for f in PAYLOAD_FIELDS) + f", {_CORRUPT} STRING"
_AS_TEXT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# Every field read as a double: non-NULL only where the JSON token is a number.
_AS_NUMBER_SCHEMA = ", ".join(f"{f} DOUBLE" for f in PAYLOAD_FIELDS)
_AS_NUMBER_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Every field with its JSON type, that of the last value where it is repeated.
_TYPED_SCHEMA = ", ".join(f"{f} VARIANT" for f in PAYLOAD_FIELDS)

# The usual payload, exactly: both fields, in this order, without white space,
# holding JSON integers of at most nine digits (so within 32 bits).  Anything
# may follow the closing brace.  Such a payload binds without a JSON parse.
_PLAIN_INT = "(?:0|-0|-?[1-9][0-9]{0,8})"
_PLAIN_PAYLOAD = '\\A\\{"temperature":' + _PLAIN_INT + ',"humidity":' + _PLAIN_INT + "\\}"

# Quoted text that binds to an integer: an optional sign and decimal digits.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Blank text: nothing but characters up to U+0020, as a Java ``trim`` sees it.
_BLANK_TEXT = r"\A[\x00-\x20]*\z"


def _bind_field(as_text: Column, as_number: Column, last_is_quoted: Column) -> Column:
    """The bound 32-bit value of one field, or NULL when it cannot be bound."""
    blank = as_text.isNull() | as_text.rlike(_BLANK_TEXT)
    # A repeated field keeps its last value in both parses, except that the
    # number parse keeps an earlier number when the last value is not one.  Then
    # the parses differ, or the last value is the same number in quotes.
    is_number = as_number.isNotNull() & (as_text.try_cast("double") == as_number) & ~last_is_quoted
    from_number = as_number.try_cast("int")
    from_text = F.when(as_text.rlike(_INTEGER_TEXT), as_text.try_cast("int"))
    return (
        F.when(blank, F.lit(0))
        .when(is_number, from_number)
        .otherwise(from_text)
    )


def _decide(parsed: Column, ignore_unknown: bool) -> Column:
    """The bound struct from one row's parses (``text``, ``number``, ``types``, ``names``, ``absent``)."""
    as_text, as_number, names = parsed["text"], parsed["number"], parsed["names"]
    bound = {f: _bind_field(as_text[f], as_number[f], F.coalesce(parsed["types"][f] == "STRING", F.lit(False))) for f in PAYLOAD_FIELDS}
    known = F.array(*[F.lit(f) for f in PAYLOAD_FIELDS])
    if ignore_unknown:
        has_unknown = ~F.array_contains(names, "temperature")
    else:
        has_unknown = F.size(F.array_except(F.coalesce(names, F.array().cast("array<string>")), known)) > 0
    reason = (
        F.when(parsed["absent"], F.lit("null_payload"))
        .when(as_text.isNull() | as_text[_CORRUPT].isNotNull() | names.isNull(), F.lit("malformed"))
        .when(has_unknown, F.lit("unknown_field"))
        .when(bound["temperature"].isNull() | bound["humidity"].isNull(), F.lit("bad_value"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, bound["temperature"]).alias("temperature"),
        F.when(ok, bound["humidity"]).alias("humidity"),
        reason.alias("reason"),
    )


def decode_payload(value_text: Column | str, ignore_unknown: bool = False) -> Column:
    """Bind a payload (as text) to ``struct<temperature INT, humidity INT, reason STRING>``.

    When ``reason`` is set, ``temperature`` and ``humidity`` are NULL.  The
    usual payload shape binds through one anchored pattern match.  Any other
    payload goes through the full rules; its parses are bound to one
    lambda variable, so each runs once per row however often the rules refer
    to it.

    With ``ignore_unknown``, other fields are no reason to reject a payload that
    has a ``temperature``; one of another shape without it is an ``unknown_field``.
    """
    value = F.col(value_text) if isinstance(value_text, str) else value_text
    # In the usual shape the temperature sits between the first ':' and the
    # first ',', and the humidity between the last ':' before the first '}'
    # and that brace.
    plain_temperature = F.substring_index(F.substring_index(value, ",", 1), ":", -1)
    plain_humidity = F.substring_index(F.substring_index(value, "}", 1), ":", -1)
    plain = F.struct(
        plain_temperature.try_cast("int").alias("temperature"),
        plain_humidity.try_cast("int").alias("humidity"),
        F.lit(None).cast("string").alias("reason"),
    )
    typed = F.from_json(value, _TYPED_SCHEMA, _AS_NUMBER_OPTIONS)
    parsed = F.struct(
        F.from_json(value, _AS_TEXT_SCHEMA, _AS_TEXT_OPTIONS).alias("text"),
        F.from_json(value, _AS_NUMBER_SCHEMA, _AS_NUMBER_OPTIONS).alias("number"),
        F.json_object_keys(value).alias("names"),
        value.isNull().alias("absent"),
        F.struct(*[F.schema_of_variant(typed[f]).alias(f) for f in PAYLOAD_FIELDS]).alias("types"),
    )
    general = F.transform(F.array(parsed), lambda p: _decide(p, ignore_unknown))[0]
    return F.when(value.rlike(_PLAIN_PAYLOAD), plain).otherwise(general)
