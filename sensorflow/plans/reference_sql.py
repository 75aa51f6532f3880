"""Reference SQL (DuckDB dialect) stating what the jobs return, used as tests.

The tables are visible as views named after them (``topic_records``,
``committed_offsets``, ``partition_snapshots``, ``stream_profiles``, ``window_history``).  The
statements are written independently of the Spark jobs: the lateness rule is
a plain running maximum over each partition, payloads are checked with
regular expressions, and bytes are turned into text by a hexadecimal
rewrite.  They are meant for small tables.
"""

from __future__ import annotations

# --- Bytes to text -------------------------------------------------------------
#
# Well-formed UTF-8 sequences, and maximal prefixes of truncated ones, as
# upper-case hex pairs.  A prefix or a stray byte becomes U+FFFD (EFBFBD).

_X = "[0-9A-F]"
_C = "[89AB]" + _X
_VALID_UTF8_HEX = "|".join(
    [
        "[0-7]" + _X,
        "(?:C[2-9A-F]|D" + _X + ")" + _C,
        "E0[AB]" + _X + _C,
        "E[1-9A-CEF]" + _C + _C,
        "ED[89]" + _X + _C,
        "F0[9AB]" + _X + _C + _C,
        "F[1-3]" + _C + _C + _C,
        "F48" + _X + _C + _C,
    ]
)
_INVALID_UTF8_HEX = "|".join(
    [
        "E0[AB]" + _X,
        "E[1-9A-CEF]" + _C,
        "ED[89]" + _X,
        "F0[9AB]" + _X + "(?:" + _C + ")?",
        "F[1-3]" + _C + "(?:" + _C + ")?",
        "F48" + _X + "(?:" + _C + ")?",
        "C[2-9A-F]",
        "D" + _X,
        "E" + _X,
        "F[0-4]",
        _X + _X,
    ]
)


def utf8_text(col: str) -> str:
    """SQL turning a BLOB into text, each invalid UTF-8 sequence replaced by U+FFFD."""
    marked = f"regexp_replace(hex({col}), '({_VALID_UTF8_HEX})|({_INVALID_UTF8_HEX})', '\\1|\\2;', 'g')"
    fixed = f"replace(regexp_replace({marked}, '\\|[0-9A-F]+;', 'EFBFBD', 'g'), '|;', '')"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE decode(unhex({fixed})) END"


def utf8_valid(col: str) -> str:
    """SQL: true when a non-NULL BLOB is well-formed UTF-8."""
    return f"regexp_full_match(hex({col}), '(?:{_VALID_UTF8_HEX})*')"


# --- JSON payload --------------------------------------------------------------

_WS = "[ \\t\\n\\r]*"
_STR = '"(?:[^"\\\\\\x00-\\x1f]|\\\\["\\\\/bfnrt]|\\\\u[0-9a-fA-F]{4})*"'
_NUM = "-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NESTED = "\\{[^{}\\[\\]]*\\}|\\[[^{}\\[\\]]*\\]"
_VAL = f"(?:{_STR}|{_NUM}|true|false|null|{_NESTED})"
_PAIR = f"{_STR}{_WS}:{_WS}{_VAL}"
_OBJECT = f"^{_WS}(\\{{{_WS}(?:{_PAIR}{_WS}(?:,{_WS}{_PAIR}{_WS})*)?\\}})"
_PAIR_CAPTURE = f'"((?:[^"\\\\\\x00-\\x1f]|\\\\.)*)"{_WS}:{_WS}({_VAL})'


def _last_token(name: str) -> str:
    pos = f"list_position(list_reverse(names), '{name}')"
    return f"CASE WHEN {pos} IS NULL THEN NULL ELSE vals[len(vals) + 1 - {pos}] END"


def _bind(token: str) -> str:
    text = f"(({token})::JSON ->> '$')"
    number = f"trunc(try_cast({token} AS DOUBLE))"
    return f"""CASE
      WHEN {token} IS NULL OR {token} = 'null' THEN 0
      WHEN {token} IN ('true', 'false') OR {token} LIKE '{{%' OR {token} LIKE '[%' THEN NULL
      WHEN {token} LIKE '"%' THEN CASE
          WHEN regexp_full_match({text}, '[\\x00-\\x20]*') THEN 0
          WHEN regexp_full_match({text}, '[+-]?[0-9]+')
               AND try_cast({text} AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN try_cast({text} AS HUGEINT)::INTEGER
        END
      WHEN {number} BETWEEN -2147483648 AND 2147483647 THEN {number}::INTEGER
    END"""


# Distinct records of the 'temperatures' topic, as text, with the bound payload.
_RECS = """
recs AS (
  SELECT DISTINCT ON (partition, "offset") key AS key_raw, value AS value_raw, partition, "offset",
         epoch_us(timestamp) AS us, timestamp AS ts_raw, headers
  FROM topic_records WHERE topic = 'temperatures'
)"""

# The same records without producer retry copies: a record equal in key, value,
# timestamp and headers to the record at the next lower offset of its partition.
_RECS_WITHOUT_RETRIES = """
recs AS (
  SELECT * EXCLUDE (retry) FROM (
    SELECT *, lag("offset") OVER w IS NOT NULL
              AND key_raw IS NOT DISTINCT FROM lag(key_raw) OVER w
              AND value_raw IS NOT DISTINCT FROM lag(value_raw) OVER w
              AND us = lag(us) OVER w
              AND headers IS NOT DISTINCT FROM lag(headers) OVER w AS retry
    FROM (SELECT DISTINCT ON (partition, "offset") key AS key_raw, value AS value_raw, partition, "offset",
                 epoch_us(timestamp) AS us, timestamp AS ts_raw, headers
          FROM topic_records WHERE topic = 'temperatures')
    WINDOW w AS (PARTITION BY partition ORDER BY "offset")
  ) WHERE NOT retry
)"""

_BIND = f"""
txt AS (
  SELECT *, {utf8_text('key_raw')} AS key, {utf8_text('value_raw')} AS value FROM recs
),
obj AS (
  SELECT *, regexp_extract(value, '{_OBJECT}', 1) AS obj FROM txt
),
pairs AS (
  SELECT *, regexp_extract_all(obj, '{_PAIR_CAPTURE}', 1) AS names,
            regexp_extract_all(obj, '{_PAIR_CAPTURE}', 2) AS vals FROM obj
),
bound AS (
  SELECT *, {_bind(_last_token('temperature'))} AS t0, {_bind(_last_token('humidity'))} AS h0 FROM pairs
),
decoded AS (
  SELECT key_raw, value_raw, key, value, partition, "offset", us, make_timestamp(us) AS event_time, headers, names,
    CASE
      WHEN value_raw IS NULL THEN 'null_payload'
      WHEN obj IS NULL OR obj = '' THEN 'malformed'
      WHEN len(list_filter(names, lambda n: n NOT IN ('temperature', 'humidity'))) > 0 THEN 'unknown_field'
      WHEN t0 IS NULL OR h0 IS NULL THEN 'bad_value'
    END AS reason,
    t0, h0
  FROM bound
),
payloads AS (
  SELECT * EXCLUDE (t0, h0),
         CASE WHEN reason IS NULL THEN t0 END AS temperature,
         CASE WHEN reason IS NULL THEN h0 END AS humidity
  FROM decoded
)"""

DECODED = _RECS + "," + _BIND
DECODED_WITHOUT_RETRIES = _RECS_WITHOUT_RETRIES + "," + _BIND


def judged(window_us: int = 60_000_000, grace_us: int = 60_000_000, source: str = "payloads") -> str:
    """CTEs ``keyed`` and ``judged``: keyed readings with window, stream time and acceptance."""
    return f"""
keyed AS (
  SELECT partition, "offset", key, us, event_time, temperature FROM {source}
  WHERE reason IS NULL AND key IS NOT NULL
),
judged AS (
  SELECT *, start_us + {window_us} AS end_us,
         make_timestamp(start_us) AS window_start, make_timestamp(start_us + {window_us}) AS window_end,
         stream_us, make_timestamp(stream_us) AS stream_time,
         start_us + {window_us} > stream_us - {grace_us} AS accepted
  FROM (
    SELECT *, us - (((us % {window_us}) + {window_us}) % {window_us}) AS start_us,
           max(us) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_us
    FROM keyed
  )
)"""


_AVG = "CAST(CAST(s AS BIGINT) // c AS DOUBLE)"

WINDOWS = f"""
windows AS (
  SELECT key, window_start, window_end, CAST(s AS BIGINT) AS temp_sum, c AS temp_count, {_AVG} AS avg_temperature
  FROM (SELECT key, window_start, window_end, sum(temperature) AS s, count(*) AS c
        FROM judged WHERE accepted GROUP BY ALL)
)"""

PARTITION_WINDOWS = f"""
pwindows AS (
  SELECT partition, key, window_start, window_end, CAST(s AS BIGINT) AS temp_sum, c AS temp_count,
         {_AVG} AS avg_temperature
  FROM (SELECT partition, key, window_start, window_end, sum(temperature) AS s, count(*) AS c
        FROM judged WHERE accepted GROUP BY ALL)
)"""

UPDATES = """
updates AS (
  SELECT partition, "offset", key, window_start, window_end, temp_sum, temp_count,
         CAST(temp_sum // temp_count AS DOUBLE) AS avg_temperature
  FROM (
    SELECT *, CAST(sum(temperature) OVER w AS BIGINT) AS temp_sum, count(*) OVER w AS temp_count
    FROM judged WHERE accepted
    WINDOW w AS (PARTITION BY partition, key, window_start ORDER BY "offset" ROWS UNBOUNDED PRECEDING)
  )
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


_CHAIN = _with(DECODED, judged())
_CHAIN_W = _with(DECODED, judged(), WINDOWS)
_CHAIN_PW = _with(DECODED, judged(), PARTITION_WINDOWS)
_CHAIN_U = _with(DECODED, judged(), UPDATES)
_CHAIN_UPW = _with(DECODED, judged(), UPDATES, PARTITION_WINDOWS)

# Latest commit per group and partition (by time, then offset), identical rows once.
_POSITIONS = """
commits AS (SELECT DISTINCT * FROM committed_offsets),
positions AS (
  SELECT group_id, topic, partition,
         arg_max(committed_offset, (epoch_us(commit_time), committed_offset)) AS committed_offset
  FROM commits GROUP BY ALL
)"""

_LATEST_ENDS = """
latest_ends AS (
  SELECT topic, partition,
         arg_max(log_end_offset, epoch_us(snapshot_time)) AS log_end_offset,
         arg_max(log_start_offset, epoch_us(snapshot_time)) AS log_start_offset
  FROM partition_snapshots WHERE log_end_offset IS NOT NULL GROUP BY ALL
)"""

# Distinct heartbeats of the devices, with their key as text.
_HEARTBEATS = f"""
beats AS (
  SELECT DISTINCT ON (partition, "offset") {utf8_text('key')} AS key, make_timestamp(epoch_us(timestamp)) AS time,
         partition, "offset", {utf8_text('value')} AS value
  FROM topic_records WHERE topic = 'device-heartbeats' AND key IS NOT NULL
)"""

_WINDOW_COLS = "key, window_start, window_end, temp_sum, temp_count, avg_temperature"

ORACLE_SQL: dict[str, str] = {
    "topic_scan": """
SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset",
       make_timestamp(epoch_us(timestamp)) AS timestamp, timestampType
FROM topic_records WHERE topic = 'temperatures'""",
    "record_decode": _with(DECODED)
    + 'SELECT key, value, event_time, partition, "offset" FROM payloads',
    "payload_decode": _with(DECODED)
    + 'SELECT partition, "offset", temperature, humidity, reason FROM payloads',
    "reject_feed": _with(DECODED)
    + 'SELECT key, value, event_time, partition, "offset", reason FROM payloads WHERE reason IS NOT NULL',
    "temperature_projection": _with(DECODED)
    + 'SELECT key, event_time, temperature, partition, "offset" FROM payloads WHERE reason IS NULL',
    "keyed_readings": _with(DECODED)
    + 'SELECT key, event_time, temperature, partition, "offset" FROM payloads WHERE reason IS NULL AND key IS NOT NULL',
    "decode_and_quarantine": _with(DECODED)
    + 'SELECT partition, "offset", key, event_time, temperature, humidity FROM payloads WHERE reason IS NULL',
    "stream_tap": _with(DECODED)
    + """SELECT partition, "offset", coalesce(key, 'null') || ' => ' || coalesce(value, 'null') AS line FROM payloads""",
    "reading_feed": _with(DECODED)
    + """SELECT partition, "offset", temperature, humidity,
       'Temperature = ' || temperature || ' - Humidity = ' || humidity AS line
FROM payloads WHERE reason IS NULL""",
    "tumbling_assign": _CHAIN
    + 'SELECT partition, "offset", key, event_time, temperature, window_start, window_end FROM judged',
    "grace_accepted": _CHAIN
    + 'SELECT partition, "offset", key, event_time, temperature, window_start, window_end, stream_time FROM judged WHERE accepted',
    "exact_grace_at_scale": _CHAIN
    + 'SELECT partition, "offset", key, event_time, temperature, window_start, window_end, stream_time FROM judged WHERE accepted',
    "late_records": _CHAIN
    + """SELECT partition, "offset", key, event_time, temperature, window_start, window_end, stream_time,
       (stream_us // 1000) - (us // 1000) AS behind_ms
FROM judged WHERE NOT accepted""",
    "window_sum_count": _CHAIN_W + "SELECT key, window_start, window_end, temp_sum, temp_count FROM windows",
    "window_average": _CHAIN_W + f"SELECT {_WINDOW_COLS} FROM windows",
    "high_temperature_windows": _CHAIN_W + f"SELECT {_WINDOW_COLS} FROM windows WHERE avg_temperature > 23",
    "temperature_alert_job": _CHAIN_W + f"SELECT {_WINDOW_COLS}, avg_temperature > 23 AS alert FROM windows",
    "window_average_no_grace": _with(DECODED, judged())
    + f"""SELECT key, window_start, window_end, CAST(s AS BIGINT) AS temp_sum, c AS temp_count, {_AVG} AS avg_temperature
FROM (SELECT key, window_start, window_end, sum(temperature) AS s, count(*) AS c FROM judged GROUP BY ALL)""",
    "per_partition_window_average": _CHAIN_PW + f"SELECT partition, {_WINDOW_COLS} FROM pwindows",
    "stream_window_average_exact": _CHAIN_PW + f"SELECT partition, {_WINDOW_COLS} FROM pwindows",
    "stream_fanout": _CHAIN_PW + f"SELECT partition, {_WINDOW_COLS} FROM pwindows",
    "stream_resume": _CHAIN_W + f"SELECT {_WINDOW_COLS} FROM windows",
    "window_average_upsert": _CHAIN_W + f"SELECT {_WINDOW_COLS} FROM windows",
    "average_updates": _CHAIN_U + "SELECT * FROM updates",
    "alert_updates": _CHAIN_U + "SELECT * FROM updates WHERE avg_temperature > 23",
    "average_feed": _CHAIN_U
    + """SELECT partition, "offset", key, window_start, window_end, avg_temperature,
       'Average temperature of [' || coalesce(key, 'null') || '@' || epoch_ms(window_start) || '/' || epoch_ms(window_end)
       || '] is now ' || CAST(avg_temperature AS BIGINT) || '.0' AS message
FROM updates""",
    "alert_feed": _CHAIN_U
    + """SELECT partition, "offset", key, window_start, window_end, avg_temperature, 23 AS threshold,
       'High temperature alert for [' || coalesce(key, 'null') || '@' || epoch_ms(window_start) || '/'
       || epoch_ms(window_end) || ']: average ' || CAST(avg_temperature AS BIGINT) || '.0'
       || ' is above the threshold of 23' AS message
FROM updates WHERE avg_temperature > 23""",
    "stream_reject_quarantine": _with(DECODED)
    + 'SELECT key, value, event_time, partition, "offset", reason FROM payloads WHERE reason IS NOT NULL',
    "stream_late_counts": _CHAIN
    + """SELECT partition, count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS late
FROM judged GROUP BY partition""",
    "custom_window_average": _with(DECODED, judged(300_000_000, 120_000_000), WINDOWS)
    + f"SELECT {_WINDOW_COLS}, avg_temperature > 23 AS alert FROM windows",
    "hourly_rollup": _CHAIN_W
    + """SELECT key, hour_start, CAST(s AS BIGINT) AS temp_sum, c AS temp_count,
       CAST(CAST(s AS BIGINT) // c AS DOUBLE) AS avg_temperature, windows, alert_windows
FROM (
  SELECT key, make_timestamp(epoch_us(window_start) - (((epoch_us(window_start) % 3600000000) + 3600000000) % 3600000000)) AS hour_start,
         sum(temp_sum) AS s, sum(temp_count) AS c, count(*) AS windows,
         count(*) FILTER (WHERE avg_temperature > 23) AS alert_windows
  FROM windows GROUP BY ALL
)""",
    "alert_episodes": _CHAIN_W
    + """SELECT key, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       max(avg_temperature) AS peak_avg, sum(temp_count) AS readings
FROM (
  SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS episode
  FROM (
    SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY key ORDER BY window_start) = window_start THEN 0 ELSE 1 END AS brk
    FROM windows WHERE avg_temperature > 23
  )
) GROUP BY key, episode""",
    "sensor_gaps": _CHAIN_W
    + """SELECT key, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS missing_minutes
FROM (
  SELECT key, lag(window_end) OVER (PARTITION BY key ORDER BY window_start) AS gap_start, window_start AS gap_end
  FROM windows WHERE window_start >= make_timestamp(946684800000000)
) WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= 300000000""",
    "key_alert_summary": _CHAIN_W
    + """SELECT r.key, r.accepted, r.late, coalesce(w.windows, 0) AS windows, coalesce(w.alert_windows, 0) AS alert_windows,
       w.first_alert, w.last_alert
FROM (SELECT key, count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS late
      FROM judged GROUP BY key) r
LEFT JOIN (SELECT key, count(*) AS windows, count(*) FILTER (WHERE avg_temperature > 23) AS alert_windows,
                  min(window_start) FILTER (WHERE avg_temperature > 23) AS first_alert,
                  max(window_start) FILTER (WHERE avg_temperature > 23) AS last_alert
           FROM windows GROUP BY key) w ON r.key = w.key""",
    "threshold_sweep": _CHAIN_W
    + """SELECT t.threshold::INTEGER AS threshold,
       count(w.key) AS alert_windows, count(DISTINCT w.key) AS alert_keys
FROM range(18, 29) t(threshold) LEFT JOIN windows w ON w.avg_temperature > t.threshold
GROUP BY t.threshold""",
    "grace_sensitivity": _with(
        DECODED,
        judged(),
        """graces AS (SELECT * FROM (VALUES (0), (1), (2), (5)) g(grace_minutes))""",
        """per_grace AS (SELECT g.grace_minutes, j.*, j.end_us > j.stream_us - g.grace_minutes * 60000000 AS ok
                      FROM judged j CROSS JOIN graces g)""",
    )
    + """SELECT c.grace_minutes::INTEGER AS grace_minutes, c.accepted, c.late,
       coalesce(w.windows, 0) AS windows, coalesce(w.alert_windows, 0) AS alert_windows
FROM (SELECT grace_minutes, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS late
      FROM per_grace GROUP BY grace_minutes) c
LEFT JOIN (SELECT grace_minutes, count(*) AS windows, count(*) FILTER (WHERE CAST(s AS BIGINT) // c > 23) AS alert_windows
           FROM (SELECT grace_minutes, key, window_start, sum(temperature) AS s, count(*) AS c
                 FROM per_grace WHERE ok GROUP BY ALL)
           GROUP BY grace_minutes) w USING (grace_minutes)""",
    "repeated_alerts": _CHAIN_U
    + """SELECT partition, key, window_start, count(*) AS alert_count, min("offset") AS first_offset, max("offset") AS last_offset
FROM updates WHERE avg_temperature > 23 GROUP BY ALL HAVING count(*) >= 2""",
    "retracted_alerts": _CHAIN_UPW
    + """SELECT a.partition, a.key, a.window_start, a.alert_count, a.max_alert_avg, p.avg_temperature AS final_avg
FROM (SELECT partition, key, window_start, count(*) AS alert_count, max(avg_temperature) AS max_alert_avg
      FROM updates WHERE avg_temperature > 23 GROUP BY ALL) a
JOIN pwindows p USING (partition, key, window_start)
WHERE p.avg_temperature <= 23""",
    "final_window_emission": _CHAIN_PW
    + """SELECT p.partition, p.key, p.window_start, p.window_end, p.temp_sum, p.temp_count, p.avg_temperature,
       p.avg_temperature > 23 AS alert
FROM pwindows p JOIN (SELECT partition, max(stream_us) AS final_us FROM judged WHERE accepted GROUP BY partition) f
  USING (partition)
WHERE epoch_us(p.window_end) + 60000000 <= f.final_us""",
    "partition_health": _with(DECODED, judged())
    + """SELECT d.partition, d.records, d.rejected, d.keyless, coalesce(j.late, 0) AS late,
       coalesce(j.accepted, 0) AS accepted, coalesce(j.out_of_order, 0) AS out_of_order
FROM (SELECT partition, count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
             count(*) FILTER (WHERE reason IS NULL AND key IS NULL) AS keyless
      FROM payloads GROUP BY partition) d
LEFT JOIN (SELECT partition, count(*) FILTER (WHERE NOT accepted) AS late, count(*) FILTER (WHERE accepted) AS accepted,
                  count(*) FILTER (WHERE accepted AND us < stream_us) AS out_of_order
           FROM judged GROUP BY partition) j USING (partition)""",
    "clock_jump_records": _with(DECODED, judged())
    + """SELECT partition, "offset", key, event_time, make_timestamp(prior_us) AS prior_time,
       CASE WHEN us < 946684800000000 THEN 'reset' ELSE 'ahead' END AS kind
FROM (SELECT *, max(us) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
      FROM keyed)
WHERE us < 946684800000000 OR (prior_us IS NOT NULL AND us - prior_us > 60000000)""",
    "unknown_field_census": _with(DECODED)
    + """SELECT field, count(*) AS records, min(event_time) AS first_seen
FROM (SELECT DISTINCT partition, "offset", event_time, unnest(names) AS field
      FROM payloads WHERE reason IS NULL OR reason NOT IN ('null_payload', 'malformed'))
WHERE field NOT IN ('temperature', 'humidity') GROUP BY field""",
    "reject_reason_counts": _with(DECODED)
    + """SELECT partition, reason, make_timestamp(us - (((us % 3600000000) + 3600000000) % 3600000000)) AS hour,
       count(*) AS rejects, CAST(max(octet_length(encode(value))) AS INTEGER) AS max_value_bytes
FROM payloads WHERE reason IS NOT NULL GROUP BY ALL""",
    "key_partition_spread": _with(DECODED)
    + """SELECT key, count(*) AS partitions, sum(n) AS records, max(n) / sum(n) AS main_share
FROM (SELECT key, partition, count(*) AS n FROM payloads WHERE key IS NOT NULL GROUP BY ALL)
GROUP BY key HAVING count(*) >= 2""",
    "key_volume_top": _with(DECODED)
    + """SELECT CAST(rank AS INTEGER) AS rank, key, records, share FROM (
  SELECT key, records, records / sum(records) OVER () AS share,
         row_number() OVER (ORDER BY records DESC, encode(key) ASC) AS rank
  FROM (SELECT key, count(*) AS records FROM payloads WHERE key IS NOT NULL GROUP BY key)
) WHERE rank <= 10""",
    "backlog_records": _with(DECODED, _POSITIONS)
    + """SELECT d.partition, d."offset", d.key, d.value, d.event_time AS timestamp
FROM payloads d LEFT JOIN (SELECT partition, committed_offset FROM positions
                           WHERE group_id = 'window-averager' AND topic = 'temperatures') p USING (partition)
WHERE p.committed_offset IS NULL OR d."offset" >= p.committed_offset""",
    "producer_retry_duplicates": _with(DECODED)
    + """SELECT partition, "offset", prev_offset AS original_offset, key FROM (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(key_raw) OVER w AS pk, lag(value_raw) OVER w AS pv,
         lag(us) OVER w AS pu, lag(headers) OVER w AS ph
  FROM payloads WINDOW w AS (PARTITION BY partition ORDER BY "offset")
) WHERE prev_offset IS NOT NULL AND key_raw IS NOT DISTINCT FROM pk AND value_raw IS NOT DISTINCT FROM pv
        AND us = pu AND headers IS NOT DISTINCT FROM ph""",
    "next_window_forecast": _CHAIN_W
    + """SELECT key, count(*) AS windows, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast
FROM (SELECT key, avg_temperature AS y,
             (epoch_us(window_start) - 1773619200000000) / 60000000.0 AS x
      FROM windows WHERE window_start >= make_timestamp(946684800000000))
GROUP BY key HAVING count(DISTINCT x) >= 2""",
    "latest_commits": """
SELECT group_id, topic, partition, committed_offset, commit_time, metadata, commits FROM (
  SELECT *, count(*) OVER g AS commits,
         row_number() OVER (g ORDER BY commit_time DESC, committed_offset DESC, metadata DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM committed_offsets)
  WINDOW g AS (PARTITION BY group_id, topic, partition)
) WHERE rn = 1""",
    "consumer_lag": _with(_POSITIONS, _LATEST_ENDS)
    + """SELECT p.group_id, p.topic, p.partition, p.committed_offset, e.log_end_offset,
       e.log_end_offset - p.committed_offset AS lag
FROM positions p LEFT JOIN latest_ends e USING (topic, partition)""",
    "commit_rewinds": """
SELECT group_id, topic, partition, commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS reread
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY commit_time, committed_offset) AS previous_offset
      FROM (SELECT DISTINCT group_id, topic, partition, commit_time, committed_offset FROM committed_offsets))
WHERE committed_offset < previous_offset""",
    "lag_over_time": """
WITH c AS (SELECT DISTINCT group_id, topic, partition, commit_time, committed_offset FROM committed_offsets)
SELECT group_id, topic, partition, snapshot_time, log_end_offset, committed_offset,
       log_end_offset - committed_offset AS lag
FROM (
  SELECT c.group_id, s.topic, s.partition, s.snapshot_time, s.log_end_offset,
         arg_max(c.committed_offset, (epoch_us(c.commit_time), c.committed_offset)) AS committed_offset
  FROM partition_snapshots s JOIN c ON c.topic = s.topic AND c.partition = s.partition
                                   AND c.commit_time <= s.snapshot_time
  GROUP BY ALL
)""",
    "partition_write_rate": """
SELECT topic, partition, from_time, to_time, written, seconds, written / seconds AS rate FROM (
  SELECT topic, partition, snapshot_time AS from_time,
         lead(snapshot_time) OVER w AS to_time,
         lead(log_end_offset) OVER w - log_end_offset AS written,
         (epoch_us(lead(snapshot_time) OVER w) - epoch_us(snapshot_time)) / 1000000.0 AS seconds
  FROM partition_snapshots WHERE log_end_offset IS NOT NULL
  WINDOW w AS (PARTITION BY topic, partition ORDER BY snapshot_time)
) WHERE to_time IS NOT NULL""",
    "archive_completeness": _with(_LATEST_ENDS)
    + """SELECT e.topic, e.partition, e.log_start_offset, e.log_end_offset,
       count(o."offset") FILTER (WHERE o."offset" >= e.log_start_offset AND o."offset" < e.log_end_offset) AS archived,
       e.log_end_offset - e.log_start_offset
         - count(o."offset") FILTER (WHERE o."offset" >= e.log_start_offset AND o."offset" < e.log_end_offset) AS missing,
       count(o."offset") FILTER (WHERE o."offset" >= e.log_end_offset) AS beyond
FROM latest_ends e
LEFT JOIN (SELECT DISTINCT topic, partition, "offset" FROM topic_records) o USING (topic, partition)
GROUP BY e.topic, e.partition, e.log_start_offset, e.log_end_offset""",
    "commits_behind_retention": """
WITH c AS (SELECT DISTINCT group_id, topic, partition, commit_time, committed_offset FROM committed_offsets)
SELECT group_id, topic, partition, commit_time, committed_offset, log_start_offset,
       log_start_offset - committed_offset AS skipped
FROM (
  SELECT c.group_id, c.topic, c.partition, c.commit_time, c.committed_offset,
         arg_max(s.log_start_offset, epoch_us(s.snapshot_time)) AS log_start_offset
  FROM c JOIN partition_snapshots s ON s.topic = c.topic AND s.partition = c.partition
                                   AND s.snapshot_time <= c.commit_time
  GROUP BY ALL
) WHERE committed_offset < log_start_offset""",
    "duplicate_deliveries": """
SELECT topic, partition, "offset", count(*) AS copies,
       count(DISTINCT (key, value, timestamp, timestampType, headers)) = 1
         AND count(DISTINCT (key IS NULL, value IS NULL, headers IS NULL)) = 1 AS identical
FROM topic_records GROUP BY ALL HAVING count(*) >= 2""",
    "offset_gaps": """
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records))
WHERE "offset" - prev > 1""",
    "topic_partition_summary": """
SELECT topic, partition, sum(n) AS rows, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       make_timestamp(min(tmin)) AS min_time, make_timestamp(max(tmax)) AS max_time,
       count(*) FILTER (WHERE keyless) AS keyless, count(*) FILTER (WHERE tombstone) AS tombstones
FROM (SELECT topic, partition, "offset", count(*) AS n, min(epoch_us(timestamp)) AS tmin, max(epoch_us(timestamp)) AS tmax,
             bool_or(key IS NULL) AS keyless, bool_or(value IS NULL) AS tombstone
      FROM topic_records GROUP BY ALL)
GROUP BY ALL""",
    "invalid_utf8_records": f"""
SELECT topic, partition, "offset", bad_key, bad_value, lower(hex(key)) AS key_hex FROM (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key,
         coalesce(NOT {utf8_valid('key')}, false) AS bad_key,
         coalesce(NOT {utf8_valid('value')}, false) AS bad_value
  FROM topic_records
) WHERE bad_key OR bad_value""",
    "topic_archive_ingest": """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset",
       make_timestamp(epoch_us(timestamp)) AS timestamp, timestampType, headers,
       CAST(make_timestamp(epoch_us(timestamp)) AS DATE) AS event_date
FROM topic_records""",
    "deduplicated_window_average": _with(DECODED_WITHOUT_RETRIES, judged(), WINDOWS)
    + f"SELECT {_WINDOW_COLS} FROM windows",
    "peak_open_windows": _CHAIN
    + """, opens AS (
  SELECT partition, key, start_us, end_us, min("offset") AS open_offset FROM judged WHERE accepted GROUP BY ALL
), counts AS (
  SELECT a.partition, a."offset", count(*) AS n
  FROM judged a JOIN opens o
    ON o.partition = a.partition AND o.open_offset <= a."offset" AND o.end_us + 60000000 > a.stream_us
  WHERE a.accepted GROUP BY a.partition, a."offset"
)
SELECT partition, peak_open, min("offset") AS peak_offset
FROM (SELECT *, max(n) OVER (PARTITION BY partition) AS peak_open FROM counts)
WHERE n = peak_open GROUP BY partition, peak_open""",
    "profile_window_averages": _with(DECODED)
    + """, keyed AS (
  SELECT partition, "offset", key, us, temperature FROM payloads WHERE reason IS NULL AND key IS NOT NULL
), timed AS (
  SELECT *, max(us) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_us FROM keyed
), prof AS (
  SELECT profile, topic, window_minutes::BIGINT * 60000000 AS w, grace_minutes::BIGINT * 60000000 AS g, threshold
  FROM stream_profiles
), x AS (
  SELECT p.profile, p.threshold, p.w, p.g, t.key, t.temperature, t.stream_us,
         t.us - (((t.us % p.w) + p.w) % p.w) AS start_us
  FROM timed t JOIN prof p ON p.topic = 'temperatures'
)
SELECT profile, key, make_timestamp(start_us) AS window_start, make_timestamp(start_us + w) AS window_end,
       CAST(sum(temperature) AS BIGINT) AS temp_sum, count(*) AS temp_count,
       CAST(CAST(sum(temperature) AS BIGINT) // count(*) AS DOUBLE) AS avg_temperature,
       CAST(CAST(sum(temperature) AS BIGINT) // count(*) AS DOUBLE) > threshold AS alert
FROM x WHERE start_us + w > stream_us - g
GROUP BY profile, threshold, key, start_us, w""",
    "window_alert_transitions": _CHAIN_W
    + """SELECT key, window_start, avg_temperature, alert, previous_window_start,
       CASE WHEN alert THEN 'onset' ELSE 'recovery' END AS transition
FROM (SELECT key, window_start, avg_temperature, avg_temperature > 23 AS alert,
             lag(window_start) OVER w AS previous_window_start, lag(avg_temperature > 23) OVER w AS was
      FROM windows WINDOW w AS (PARTITION BY key ORDER BY window_start))
WHERE alert <> coalesce(was, false)""",
    "late_reading_delay_histogram": _CHAIN
    + """SELECT partition, ((stream_us // 1000) - (us // 1000)) // 60000 AS minutes_behind, count(*) AS late
FROM judged WHERE NOT accepted GROUP BY ALL""",
    "profile_validation": """
SELECT profile, upper(trim(security_protocol)) AS protocol,
  CASE
    WHEN upper(trim(security_protocol)) NOT IN ('PLAINTEXT', 'SSL', 'SASL_PLAINTEXT', 'SASL_SSL') THEN 'unknown_protocol'
    WHEN upper(trim(security_protocol)) = 'SSL' AND (truststore_location IS NULL OR trim(truststore_location) = '')
      THEN 'missing_truststore'
    WHEN window_minutes < 1 THEN 'bad_window'
    WHEN grace_minutes < 0 THEN 'bad_grace'
  END AS problem
FROM stream_profiles""",
    "firmware_quality": _with(
        DECODED,
        judged(),
        """
fw AS (SELECT *, list_filter(headers, lambda h: h.key = 'fw')[1].value AS fw_raw FROM payloads)""",
        f"""
versions AS (SELECT partition, "offset", key, reason, {utf8_text('fw_raw')} AS firmware FROM fw)""",
    )
    + """SELECT firmware, count(*) AS records, count(DISTINCT v.key) AS sensors, count(reason) AS rejected,
       count(j.key) AS late, (count(reason) + count(j.key)) / count(*) AS bad_share
FROM versions v LEFT JOIN (SELECT * FROM judged WHERE NOT accepted) j USING (partition, "offset")
GROUP BY firmware""",
    "late_alert_corrections": _CHAIN_W
    + """SELECT f.key, f.window_start, CASE WHEN f.a > 23 THEN 'raise' ELSE 'withdraw' END AS correction,
       w.avg_temperature AS reported_avg, f.a AS full_avg, f.c - coalesce(w.temp_count, 0) AS late_readings
FROM (SELECT key, window_start, count(*) AS c, CAST(CAST(sum(temperature) AS BIGINT) // count(*) AS DOUBLE) AS a
      FROM judged GROUP BY ALL) f
LEFT JOIN windows w ON w.key = f.key AND w.window_start = f.window_start
WHERE (f.a > 23) <> coalesce(w.avg_temperature > 23, false)""",
    "reject_replay": _with(
        DECODED,
        judged(),
        WINDOWS,
        """
gained AS (
  SELECT r.key, make_timestamp(r.start_us) AS window_start, count(*) AS n, CAST(sum(r.t0) AS BIGINT) AS s
  FROM (SELECT *, us - (((us % 60000000) + 60000000) % 60000000) AS start_us FROM decoded
        WHERE reason = 'unknown_field' AND key IS NOT NULL AND list_contains(names, 'temperature')
              AND t0 IS NOT NULL AND h0 IS NOT NULL) r
  ASOF LEFT JOIN judged j ON j.partition = r.partition AND r."offset" > j."offset"
  WHERE j.stream_us IS NULL OR r.start_us + 60000000 > j.stream_us - 60000000
  GROUP BY ALL
)""",
    )
    + """SELECT *, CASE WHEN corrected_avg > 23 AND NOT coalesce(reported_avg > 23, false) THEN 'raise'
                WHEN reported_avg > 23 AND corrected_avg <= 23 THEN 'withdraw' END AS correction
FROM (SELECT key, window_start, n AS recovered, avg_temperature AS reported_avg,
             CAST((s + coalesce(temp_sum, 0)) // (n + coalesce(temp_count, 0)) AS DOUBLE) AS corrected_avg
      FROM gained LEFT JOIN windows USING (key, window_start))""",
    "restart_double_counts": _with(
        DECODED,
        judged(),
        PARTITION_WINDOWS,
        """
moves AS (
  SELECT partition, committed_offset AS lo,
         lag(committed_offset) OVER (PARTITION BY partition ORDER BY commit_time, committed_offset) AS hi
  FROM (SELECT DISTINCT partition, commit_time, committed_offset FROM committed_offsets
        WHERE group_id = 'window-averager' AND topic = 'temperatures')
),
extra AS (
  SELECT j.partition, j.key, j.window_start, count(*) AS n, CAST(sum(temperature) AS BIGINT) AS s
  FROM judged j JOIN moves m ON j.partition = m.partition AND j."offset" >= m.lo AND j."offset" < m.hi
  WHERE accepted GROUP BY ALL
)""",
    )
    + """SELECT partition, key, window_start, n AS extra_readings, avg_temperature,
       CAST((temp_sum + s) // (temp_count + n) AS DOUBLE) AS distorted_avg,
       (avg_temperature > 23) <> ((temp_sum + s) // (temp_count + n) > 23) AS alert_changed
FROM extra JOIN pwindows USING (partition, key, window_start)""",
    "sensor_gap_heartbeats": _with(DECODED, judged(), WINDOWS, _HEARTBEATS)
    + """SELECT g.key, gap_start, gap_end, count(b.key) AS heartbeats, max(b.time) AS last_heartbeat
FROM (SELECT key, lag(window_end) OVER (PARTITION BY key ORDER BY window_start) AS gap_start, window_start AS gap_end
      FROM windows WHERE window_start >= make_timestamp(946684800000000)) g
LEFT JOIN beats b ON b.key = g.key AND b.time >= gap_start AND b.time < gap_end
WHERE epoch_us(gap_end) - epoch_us(gap_start) >= 300000000
GROUP BY ALL""",
    "sensor_status": _with(DECODED, judged(), WINDOWS, _HEARTBEATS)
    + """SELECT key, r.event_time AS last_reading, r.temperature, w.avg_temperature, w.avg_temperature > 23 AS alert,
       ((SELECT max(us) FROM keyed) - r.us) // 60000000 AS silent_minutes, b.time AS last_heartbeat,
       CASE WHEN json_type(b.value, '$.rssi') IN ('BIGINT', 'UBIGINT') THEN (b.value ->> '$.rssi')::INTEGER END AS rssi
FROM (SELECT key FROM keyed UNION SELECT key FROM beats) k
LEFT JOIN (SELECT DISTINCT ON (key) * FROM judged WHERE accepted
           ORDER BY key, us DESC, partition DESC, "offset" DESC) r USING (key)
LEFT JOIN (SELECT DISTINCT ON (key) * FROM windows ORDER BY key, window_start DESC) w USING (key)
LEFT JOIN (SELECT DISTINCT ON (key) * FROM beats ORDER BY key, time DESC, partition DESC, "offset" DESC) b USING (key)""",
    "site_heat_report": """
WITH h AS (
  SELECT *, make_timestamp(epoch_us(window_start))::DATE AS day, string_split(key, '.')[1] AS site,
         string_split(key, '.')[2] AS zone, temp_sum // temp_count > 23 AS alert
  FROM window_history WHERE temp_count >= 1
)
SELECT day, CASE GROUPING(site, zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'site' ELSE 'all' END AS level, site, zone,
       count(DISTINCT key) AS sensors, count(*) AS windows, count(*) FILTER (WHERE alert) AS alert_windows,
       CAST(CAST(sum(temp_sum) AS BIGINT) // CAST(sum(temp_count) AS BIGINT) AS DOUBLE) AS avg_temperature
FROM h GROUP BY GROUPING SETS ((day, site, zone), (day, site), (day))""",
    "unusual_windows": _with(
        DECODED,
        judged(),
        WINDOWS,
        """
usual AS (
  SELECT key, (epoch_us(window_start) // 3600000000) % 24 AS hour, avg(temp_sum // temp_count) AS usual,
         stddev_samp(temp_sum // temp_count) AS spread
  FROM window_history WHERE temp_count >= 1 GROUP BY ALL HAVING count(*) >= 10
)""",
    )
    + """SELECT w.key, window_start, avg_temperature, usual, spread
FROM windows w JOIN usual u ON w.key = u.key AND (((epoch_us(window_start) // 3600000000) % 24) + 24) % 24 = u.hour
WHERE abs(avg_temperature - usual) > 3 * spread""",
    "stream_job_log": _CHAIN_U
    + """SELECT partition, "offset", 'record' AS stage, coalesce(key, 'null') || ' => ' || coalesce(value, 'null') AS line
FROM payloads
UNION ALL SELECT partition, "offset", 'temperature', 'TEMPERATURE = ' || temperature FROM payloads WHERE reason IS NULL
UNION ALL SELECT partition, "offset", 'reading', 'Temperature = ' || temperature || ' - Humidity = ' || humidity
FROM payloads WHERE reason IS NULL
UNION ALL SELECT partition, "offset", 'average', 'AVERAGE TEMPERATURE = ' || CAST(avg_temperature AS BIGINT) || '.0'
FROM updates
UNION ALL SELECT partition, "offset", 'alert', '[' || key || '@' || epoch_ms(window_start) || '/' || epoch_ms(window_end)
       || '] => ' || CAST(avg_temperature AS BIGINT) || '.0'
FROM updates WHERE avg_temperature > 23""",
    "stream_final_windows": _with(DECODED, judged(), PARTITION_WINDOWS)
    + f"""SELECT p.partition, p.key, {', '.join('p.' + c for c in ('window_start', 'window_end', 'temp_sum', 'temp_count', 'avg_temperature'))},
       p.avg_temperature > 23 AS alert, min(j."offset") AS closing_offset
FROM pwindows p JOIN judged j ON j.partition = p.partition AND j.stream_us >= epoch_us(p.window_end) + 60000000
GROUP BY ALL""",
    "stream_after_backfill": _CHAIN_PW + f"SELECT partition, {_WINDOW_COLS} FROM pwindows",
    "stopped_job_windows": _with(
        DECODED,
        """
positions AS (
  SELECT partition, arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM committed_offsets WHERE group_id = 'window-averager' AND topic = 'temperatures' GROUP BY partition
),
processed AS (
  SELECT p.* EXCLUDE (position) FROM (SELECT * FROM payloads JOIN positions USING (partition)) p WHERE p."offset" < position
)""",
        judged(source="processed"),
    )
    + """SELECT partition, key, window_start, CAST(sum(temperature) AS BIGINT) AS temp_sum, count(*) AS temp_count,
       make_timestamp(last_us) AS stream_time
FROM (SELECT *, max(us) OVER (PARTITION BY partition) AS last_us FROM judged)
WHERE accepted AND end_us + 60000000 > last_us GROUP BY partition, key, window_start, last_us""",
    "alert_notifications": """WITH RECURSIVE """
    + ",".join([DECODED, judged(), WINDOWS])
    + """,
hot AS (SELECT key, window_start, avg_temperature FROM windows WHERE avg_temperature > 23),
pages AS (
  SELECT key, min(window_start) AS window_start FROM hot GROUP BY key
  UNION ALL
  SELECT p.key, (SELECT min(h.window_start) FROM hot h WHERE h.key = p.key AND h.window_start >= p.window_start + INTERVAL 30 MINUTE)
  FROM pages p WHERE p.window_start IS NOT NULL
)
SELECT p.key, p.window_start, arg_min(h.avg_temperature, h.window_start) AS avg_temperature, count(*) - 1 AS silenced,
       max(h.avg_temperature) AS peak_avg
FROM pages p JOIN hot h ON h.key = p.key AND h.window_start >= p.window_start AND h.window_start < p.window_start + INTERVAL 30 MINUTE
GROUP BY p.key, p.window_start""",
    "sensor_key_repair": _with(
        _RECS,
        f"""
seen AS (SELECT {utf8_text('key_raw')} AS key, us FROM recs WHERE key_raw IS NOT NULL),
known AS (SELECT DISTINCT key AS name FROM window_history)""",
    )
    + """SELECT key, (SELECT CASE WHEN count(*) = 1 THEN min(name) END FROM known
             WHERE lower(trim(name, E' \\t\\n\\r\\x0b\\x0c')) = lower(trim(s.key, E' \\t\\n\\r\\x0b\\x0c'))) AS sensor,
       records, make_timestamp(first_us) AS first_seen
FROM (SELECT key, count(*) AS records, min(us) AS first_us FROM seen GROUP BY key) s
WHERE key NOT IN (SELECT name FROM known)""",
    "sensor_calibration_offsets": """
WITH hours AS (
  SELECT key, regexp_extract(key, '^(.*)\\.[^.]*$', 1, 's') AS room, epoch_us(window_start) // 3600000000 AS hour,
         sum(temp_sum) / sum(temp_count) AS mean
  FROM window_history WHERE temp_count >= 1 AND contains(key, '.') GROUP BY ALL
),
levels AS (SELECT room, hour, median(mean) AS level FROM hours GROUP BY ALL HAVING count(*) >= 3)
SELECT key, room, count(*) AS hours, round(median(mean - level), 6) AS deviation
FROM hours JOIN levels USING (room, hour) GROUP BY key, room""",
    "nightly_history_load": _CHAIN_W
    + """SELECT CAST(window_start AS DATE) AS day, key, window_start, CAST(sum(temp_sum) AS BIGINT) AS temp_sum,
       CAST(sum(temp_count) AS BIGINT) AS temp_count
FROM (SELECT key, window_start, temp_sum, temp_count FROM windows
      UNION ALL SELECT key, window_start::TIMESTAMP, temp_sum, temp_count FROM window_history)
GROUP BY key, window_start""",
    "sensor_record_lookup": """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value
FROM topic_records WHERE key = 'roof.gw-09.t001'::BLOB""",
}
