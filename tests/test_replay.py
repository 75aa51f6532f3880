"""Replay of rejected payloads, on a small made-up topic."""

from __future__ import annotations

from records import at, payload, topic_table
from sensorflow.operators import decode as D
from sensorflow.operators.replay import add_rejects, corrected_windows, open_rejects, recovered_readings, replay_rejects
from sensorflow.settings import JobSettings
from sensorflow.sources.topic import topic_rows

ROWS = [
    (0, 0, "a", at(5_000), '{"temperature":"30","unit":"C"}'),  # before any reading
    (0, 1, "a", at(10_000), payload(20)),
    (0, 2, "a", at(11_000), '{"unit":{"x":[1]},"temperature":29.9}'),
    (0, 3, "a", at(500_000), '{"temperature":10,"unit":"C"}'),  # far ahead, but moves no stream time
    (0, 4, "b", at(12_000), payload(24)),
    (0, 5, "b", at(13_000), '{"temperature":-40,"v":2}'),
    (0, 6, "b", at(300_000), payload(1)),
    (0, 7, "b", at(14_000), '{"temperature":99,"v":2}'),  # late
    (0, 8, "b", at(300_000), '{"Temperature":9}'),
    (0, 9, "b", at(300_000), '{"temperature":9,"humidity":"wet","v":2}'),
    (0, 10, None, at(300_000), '{"temperature":9,"v":2}'),
    (0, 11, "b", at(300_000), None),
    (0, 12, "b", at(300_000), '{"temperature":'),
    (1, 0, "a", at(20_000), '{"temperature":5,"v":2}'),
]


def test_a_replay_recovers_once_and_leaves_the_rest_open(spark, tmp_path):
    s = JobSettings(offsets_per_block=2)
    table = str(tmp_path / "dead-letter")
    bound = D.bind_records(topic_rows(topic_table(spark, ROWS), s.topic, s.offsets_per_block)).cache()
    add_rejects(D.rejects(bound), table)
    assert open_rejects(spark, table).count() == 11
    for _ in range(2):
        replay_rejects(spark, table)
        assert sorted((r.partition, r.offset) for r in open_rejects(spark, table).collect()) == [(0, o) for o in range(8, 13)]
        found = {(r.partition, r.offset): r.temperature for r in recovered_readings(spark, table).collect()}
        assert found == {(0, 0): 30, (0, 2): 29, (0, 3): 10, (0, 5): -40, (0, 7): 99, (1, 0): 5}
        assert spark.read.parquet(table).where("state = 'recovered'").count() == len(found)
    keyed = D.keyed_readings(D.temperature_projection(bound))
    got = corrected_windows(keyed, recovered_readings(spark, table), s).collect()
    assert sorted(((r.key, r.window_start.timestamp() - at(0).timestamp(), *r[2:]) for r in got), key=str) == [
        ("a", 0.0, 3, 20.0, 21.0, None),
        ("a", 480.0, 1, None, 10.0, None),
        ("b", 0.0, 1, 24.0, -8.0, "withdraw"),
    ]


def test_a_replay_without_rejects_changes_nothing(spark, tmp_path):
    s = JobSettings()
    table = str(tmp_path / "dead-letter")
    bound = D.bind_records(topic_rows(topic_table(spark, [(0, 0, "a", at(0), payload(30))]), s.topic, s.offsets_per_block))
    add_rejects(D.rejects(bound), table)
    replay_rejects(spark, table)
    keyed = D.keyed_readings(D.temperature_projection(bound))
    assert corrected_windows(keyed, recovered_readings(spark, table), s).collect() == []
