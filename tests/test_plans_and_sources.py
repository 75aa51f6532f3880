"""Plan shape of the core jobs, source options, profiles and the incremental table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables
from records import lateness_table, payload, at, topic_table
from sensorflow.operators.incremental import merge_increment, merged_windows
from sensorflow.plans import profiles, readings
from sensorflow.sources.topic import kafka_options, topic_rows


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_path_stays_in_the_jvm(spark):
    plan = _final_plan(readings.window_average(spark, tables("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_topic_filter_and_columns_reach_the_scan(spark):
    df = readings.window_average(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,temperatures)" in plan
    assert "headers" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_branches_share_one_shuffle_of_the_readings(spark):
    plan = _final_plan(readings.grace_accepted(spark, tables("sf0.01")))
    assert "ReusedExchange" in plan


def test_kafka_options_plaintext():
    opts = kafka_options("b1:9092,b2:9092", security_protocol=" plaintext")
    assert opts["kafka.security.protocol"] == "PLAINTEXT"
    assert opts["subscribe"] == "temperatures"
    assert opts["startingOffsets"] == "earliest"
    assert "kafka.ssl.truststore.location" not in opts
    assert kafka_options("b1:9092", max_offsets_per_trigger=50_000)["maxOffsetsPerTrigger"] == "50000"


def test_kafka_options_tls():
    # made-up location and password, for the test only
    opts = kafka_options("b1:9093", security_protocol="SSL", truststore_location="/tls/ts.jks", truststore_password="pw")
    assert opts["kafka.ssl.truststore.location"] == "/tls/ts.jks"
    assert opts["kafka.ssl.truststore.password"] == "pw"
    with pytest.raises(ValueError):
        kafka_options("b1:9093", security_protocol="SSL")
    with pytest.raises(ValueError):
        kafka_options("b1:9093", security_protocol="TLS")


def test_profile_problems(spark):
    rows = [
        ("ok", "temperatures", "app", "b:1", " plaintext", None, 1, 1, 23),
        ("tls-no-store", "temperatures", "app", "b:1", "SSL", "  ", 1, 1, 23),
        ("odd-protocol", "temperatures", "app", "b:1", "TLS", None, 1, 1, 23),
        ("no-window", "temperatures", "app", "b:1", "SASL_SSL", None, 0, 1, 23),
        ("negative-grace", "temperatures", "app", "b:1", "PLAINTEXT", None, 1, -1, 23),
    ]
    from sensorflow.sources.tables import STREAM_PROFILES_SCHEMA

    df = spark.createDataFrame(rows, STREAM_PROFILES_SCHEMA)
    got = {r.profile: (r.protocol, r.problem) for r in profiles.profile_problems(df).collect()}
    assert got == {
        "ok": ("PLAINTEXT", None),
        "tls-no-store": ("SSL", "missing_truststore"),
        "odd-protocol": ("TLS", "unknown_protocol"),
        "no-window": ("SASL_SSL", "bad_window"),
        "negative-grace": ("PLAINTEXT", "bad_grace"),
    }


def test_usable_profile_settings(spark):
    settings = profiles.require_usable_profile(spark, tables("sf0.001"), "default").settings
    assert (settings.window_minutes, settings.grace_minutes, settings.threshold) == (1, 1, 23)


def test_profile_gives_source_options_and_hides_the_password(spark, monkeypatch):
    monkeypatch.setenv(profiles.TRUSTSTORE_PASSWORD, "made-up-for-this-test")
    run = profiles.require_usable_profile(spark, tables("sf0.001"), "ssl")
    assert run.source_options["kafka.ssl.truststore.password"] == "made-up-for-this-test"
    assert run.source_options["kafka.security.protocol"] == "SSL" and run.source_options["groupIdPrefix"]
    assert "made-up" not in repr(run)


def _profile_folder(spark, root):
    """Tables with made-up profiles: three that have a problem, and two sharing an application."""
    from sensorflow.sources.tables import STREAM_PROFILES_SCHEMA

    rows = [
        ("minute", "temperatures", "app", "b:1", "\tplaintext\n", None, 1, 1, 23),
        ("other-topic", "cellar", "app", "b:1", "PLAINTEXT", None, 5, 1, 8),
        ("no-store", "temperatures", "app", "b:1", "SSL", None, 1, 1, 23),
        ("no-protocol", "temperatures", "app", "b:1", "TLS", None, 1, 1, 23),
        ("no-window", "temperatures", "app", "b:1", "PLAINTEXT", None, 0, 1, 23),
    ]
    spark.createDataFrame(rows, STREAM_PROFILES_SCHEMA).write.parquet(f"{root}/stream_profiles.parquet")
    cellar = topic_table(spark, [(0, i, "c", at(i * 1000), payload(9)) for i in range(3)], "cellar")
    lateness_table(spark).unionByName(cellar).write.parquet(f"{root}/topic_records.parquet")
    return str(root)


def test_every_usable_profile_runs_and_the_rest_are_refused(spark, tmp_path):
    folder = _profile_folder(spark, tmp_path)
    got = {r.profile: tuple(r)[2:] for r in profiles.profile_stream_runs(spark, folder).collect()}
    assert got == {
        "minute": ("finished", None, 4, 1),
        "other-topic": ("finished", None, 1, 1),
        "no-store": ("refused", "missing_truststore", None, None),
        "no-protocol": ("refused", "unknown_protocol", None, None),
        "no-window": ("refused", "bad_window", None, None),
    }
    for profile in ("no-store", "no-protocol", "no-window", "absent"):
        with pytest.raises(ValueError):
            profiles.start_profile(spark, folder, profile, str(tmp_path / profile))
        assert not (tmp_path / profile).exists()


def test_profiles_share_one_decode_of_the_archive(spark, tmp_path, monkeypatch):
    calls, decode = [], profiles.jobs.D.payload_decode
    monkeypatch.setattr(profiles.jobs.D, "payload_decode", lambda rows: calls.append(1) or decode(rows))
    profiles.profile_stream_runs(spark, _profile_folder(spark, tmp_path))
    assert len(calls) == 1


def _windows(spark, table):
    base = int(at(0).timestamp())
    return {
        (r.key, int(r.window_start.timestamp()) - base): (r.temp_sum, r.temp_count)
        for r in merged_windows(spark, table).collect()
    }


def test_incremental_merge_continues_lateness_and_ignores_reruns(spark, tmp_path):
    table = lateness_table(spark)
    first = topic_rows(table.where("offset <= 4"))
    rest = topic_rows(table.where("offset > 4"))
    stored = str(tmp_path / "table")
    merge_increment(spark, first, stored, 0)
    assert _windows(spark, stored)[("a", 0)] == (75, 3)
    merge_increment(spark, rest, stored, 1)
    expected = {("a", 0): (75, 3), ("a", 60): (40, 2), ("b", 60): (10, 1), ("b", 120): (-7, 2)}
    assert _windows(spark, stored) == expected
    merge_increment(spark, rest, stored, 1)  # the same run again
    assert _windows(spark, stored) == expected
    merge_increment(spark, rest, stored, 2)  # the same range in another run
    assert _windows(spark, stored) == expected


def test_keyless_and_rejected_records_do_not_move_stream_time(spark):
    rows = [
        (0, 0, "a", at(10_000), payload(20)),
        (0, 1, None, at(900_000), payload(1)),  # keyless, far ahead
        (0, 2, "a", at(950_000), b"{broken"),  # rejected, far ahead
        (0, 3, "a", at(20_000), payload(30)),
    ]
    from sensorflow.operators import decode as D
    from sensorflow.operators import windows as W

    bound = D.bind_records(topic_rows(topic_table(spark, rows)))
    judged = W.judge_lateness(W.tumbling_assign(D.keyed_readings(D.temperature_projection(bound))))
    accepted = sorted(r.offset for r in judged.where(F.col("accepted")).collect())
    assert accepted == [0, 3]


def test_feeds_are_written(spark, tmp_path):
    paths = readings.publish_feeds(spark, tables("sf0.001"), str(tmp_path))
    # Values may hold newlines, so the files are compared as whole texts.
    written = sum(len(r.value) for r in spark.read.text(paths["tap"], wholetext=True).collect())
    expected = readings.stream_tap(spark, tables("sf0.001")).select(F.sum(F.length("line") + 1)).first()[0]
    assert written == expected
    lines = spark.read.text(paths["readings"]).collect()
    assert lines and all(r.value.startswith("Temperature = ") and " - Humidity = " in r.value for r in lines)
    alerts = spark.read.parquet(paths["alerts"]).collect()
    assert alerts and all(r.threshold == 23 and str(r.avg_temperature) in r.message and "23" in r.message for r in alerts)
    averages = spark.read.parquet(paths["averages"])
    assert averages.count() == readings.average_updates(spark, tables("sf0.001")).count()



def test_stream_time_is_not_computed_in_one_task_per_partition(spark):
    import re

    plan = _final_plan(readings.exact_grace_at_scale(spark, tables("sf0.001")))
    windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[", plan)
    assert windows, plan
    # The window over the readings is partitioned by partition and offset block;
    # only the small table of block maxima is windowed by partition alone.
    assert any("offset_block" in spec for spec in windows)
    big_windows = [spec for spec in windows if "offset_block" not in spec]
    assert all(re.fullmatch(r"partition#\d+", spec.strip()) for spec in big_windows)


def test_decode_split_covers_every_record_once_or_stops(spark, tmp_path):
    folder = tables("sf0.001")
    good, bad = str(tmp_path / "readings"), str(tmp_path / "dead")
    readings.decode_and_quarantine_tables(spark, folder, good, bad)
    n_good, n_bad = spark.read.parquet(good).count(), spark.read.parquet(bad).count()
    assert n_good + n_bad == readings.payload_decode(spark, folder).count()
    assert n_bad > 0
    with pytest.raises(RuntimeError, match="payload rejected"):
        readings.decode_and_quarantine_tables(
            spark, folder, str(tmp_path / "r2"), str(tmp_path / "d2"), fail_on_error=True
        )


def test_sasl_connections_carry_their_login():
    # Made-up credentials.
    options = kafka_options("b:1", security_protocol="sasl_plaintext", sasl_username="me", sasl_password='a"b\\c')
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    login = options["kafka.sasl.jaas.config"]
    assert login == 'org.apache.kafka.common.security.plain.PlainLoginModule required username="me" password="a\\"b\\\\c";'
    scram = kafka_options("b:1", security_protocol="SASL_PLAINTEXT", sasl_username="me", sasl_password="x", sasl_mechanism="SCRAM-SHA-512")
    assert "scram.ScramLoginModule" in scram["kafka.sasl.jaas.config"]
    assert not any("sasl" in k for k in kafka_options("b:1", sasl_username="me", sasl_password="x"))
