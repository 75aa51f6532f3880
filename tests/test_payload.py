"""Payload binding: defaults, coercions and reject reasons."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from sensorflow.functions.payload import decode_payload

# (payload text or None, expected temperature, humidity, reason)
CASES = [
    ('{"temperature":25,"humidity":40}', 25, 40, None),
    ('{"humidity":40}', 0, 40, None),
    ("{}", 0, 0, None),
    ('{"temperature":null,"humidity":40}', 0, 40, None),
    ('{"temperature":23.9,"humidity":40}', 23, 40, None),
    ('{"temperature":-3.9,"humidity":40}', -3, 40, None),
    ('{"temperature":2.5e1}', 25, 0, None),
    ('{"temperature":"25","humidity":40}', 25, 40, None),
    ('{"temperature":"","humidity":40}', 0, 40, None),
    ('{"temperature":1,"temperature":2}', 2, 0, None),
    ('{"temperature":25,"temperature":"25.0"}', None, None, "bad_value"),
    ('{"temperature":25,"temperature":"25d"}', None, None, "bad_value"),
    ('{"temperature":25,"temperature":" 25"}', None, None, "bad_value"),
    ('{"temperature":25,"temperature":"26"}', 26, 0, None),
    ('{"temperature":"x","temperature":25.5}', 25, 0, None),
    ('{"temperature":25} x', 25, 0, None),
    ('{"temperature":1,"temperature":26.5} {"temperature":"x"}', 26, 0, None),
    ('{"temperature":1,"temperature":"26"} {"temperature":3,"unit":2}', 26, 0, None),
    ('{"temperature":"hot","humidity":40}', None, None, "bad_value"),
    ('{"temperature":"23.9","humidity":40}', None, None, "bad_value"),
    ('{"temperature":true,"humidity":40}', None, None, "bad_value"),
    ('{"temperature":3000000000,"humidity":40}', None, None, "bad_value"),
    ('{"temperature":25,"humidity":"wet"}', None, None, "bad_value"),
    ('{"temperature":25,"humidity":40,"unit":"C"}', None, None, "unknown_field"),
    ('{"Temperature":25}', None, None, "unknown_field"),
    ('{"temperature":25', None, None, "malformed"),
    ('[{"temperature":25}]', None, None, "malformed"),
    ("{'temperature':25}", None, None, "malformed"),
    ("null", None, None, "malformed"),
    ("", None, None, "malformed"),
    (None, None, None, "null_payload"),
    ('   {"temperature":"+5"}   \n', 5, 0, None),
    ('{"temperature":{"a":1}}', None, None, "bad_value"),
    ('{"temperature":[1]}', None, None, "bad_value"),
    ('{"temperature":"  "}', 0, 0, None),
    ('{"temperature":-0.5}', 0, 0, None),
    ('{"temperature":NaN}', None, None, "malformed"),
    ('{"temperature":2147483647,"humidity":-2147483648}', 2147483647, -2147483648, None),
    ('{"temperature":2147483648}', None, None, "bad_value"),
    ('{ "humidity": 24, "temperature": 24 }', 24, 24, None),
    ('{"temperature":0,"temperature":false}', None, None, "bad_value"),
    ('{"temperature":"x","temperature":7}', 7, 0, None),
    ('{"temperature":25,"temperature":"26"}', 26, 0, None),
]


def _decode_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, v STRING")
    out = df.select("i", decode_payload(F.col("v")).alias("p")).orderBy("i").collect()
    return [(r.p.temperature, r.p.humidity, r.p.reason) for r in out]


def test_payload_cases(spark):
    got = _decode_all(spark, [c[0] for c in CASES])
    for case, result in zip(CASES, got):
        assert result == tuple(case[1:]), case[0]


def test_cases_agree_with_model():
    for text, t, h, reason in CASES:
        assert model.decode_payload(text) == (t, h, reason), text


_values = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="0123456789+-. abc", max_size=6),
    st.booleans(),
    st.none(),
)
_names = st.sampled_from(["temperature", "humidity", "Temperature", "unit"])


@st.composite
def _payloads(draw):
    pairs = draw(st.lists(st.tuples(_names, _values), max_size=4))
    body = ",".join(f"{json.dumps(n)}:{json.dumps(v)}" for n, v in pairs)
    text = "{" + body + "}"
    tail = draw(st.sampled_from(["", " x", "\n", "}", "   "]))
    cut = draw(st.booleans())
    return text[:-1] if cut else text + tail


@settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.generate],
    derandomize=True,
)
@given(st.lists(_payloads(), min_size=100, max_size=300))
def test_random_payloads_match_model(spark, texts):
    got = _decode_all(spark, texts)
    for text, result in zip(texts, got):
        assert result == model.decode_payload(text), text
