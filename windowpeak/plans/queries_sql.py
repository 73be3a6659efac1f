"""Reference SQL (DuckDB) for the table queries in ``queries.py``.

Each constant states what one query returns, written independently of the
Spark plans: arg-max by ``row_number`` instead of packed codes, replay
watermarks by a running ``max`` window. Tables are views under their names;
times are compared as instants.
"""

from __future__ import annotations


def _peaks_sql(rows: str, size_ms: int) -> str:
    """Peaks of ``rows`` (key, value, t as epoch ms) per window of ``size_ms``."""
    return f"""
WITH g AS (
  SELECT key, value, t, t - ((t % {size_ms}) + {size_ms}) % {size_ms} AS ws FROM ({rows})
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ws, key ORDER BY value DESC NULLS LAST, t DESC) AS rn
  FROM g
)
SELECT make_timestamptz(ws * 1000) AS window_start,
       make_timestamptz((ws + {size_ms}) * 1000) AS window_end,
       key,
       value AS max_value,
       CASE WHEN value IS NULL THEN NULL ELSE make_timestamptz(t * 1000) END AS original_time,
       make_timestamptz((ws + {size_ms} - 1) * 1000) AS final_time
FROM ranked WHERE rn = 1
"""


_TIMED_ROWS = (
    "SELECT key, value, (epoch_us(event_time) // 1000) AS t FROM keyed_records "
    "WHERE event_time IS NOT NULL"
)

# Accepted rows of the batch-order replay: a row is late when the largest
# time of all earlier batches has reached the end of its 20 s window.
_REPLAY_MARKS = """
  r AS (SELECT seq, batch_id, key, value, (epoch_us(event_time) // 1000) AS t FROM keyed_records),
  b AS (SELECT batch_id, max(t) AS bmax FROM r GROUP BY batch_id),
  m AS (SELECT batch_id, bmax, max(bmax) OVER (
          ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
        FROM b),
  j AS (SELECT r.*, m.wm, t - t % 20000 AS ws FROM r JOIN m USING (batch_id)
        WHERE t IS NOT NULL)
"""

KEYED_ARGMAX_SQL = _peaks_sql(_TIMED_ROWS, 20_000)

DROP_EMPTY_RESULTS_SQL = f"SELECT * FROM ({KEYED_ARGMAX_SQL}) WHERE max_value IS NOT NULL"

PEAK_ALERTS_SQL = f"""
WITH p AS (
  SELECT *, lag(max_value) OVER (PARTITION BY key ORDER BY window_start) AS previous_value
  FROM ({DROP_EMPTY_RESULTS_SQL})
), flagged AS (
  SELECT *, max_value > 90000 AS over_threshold,
         coalesce(previous_value > 0 AND max_value >= 10 * previous_value::BIGINT, false) AS jumped FROM p
)
SELECT window_start, window_end, key, max_value, original_time, previous_value, over_threshold, jumped
FROM flagged WHERE over_threshold OR jumped
"""

ARRIVAL_TIME_PEAKS_SQL = _peaks_sql(
    "SELECT key, value, (epoch_us(ingest_time) // 1000) AS t FROM keyed_records", 20_000
)

PEAK_ROLLUPS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS level, * FROM ({_peaks_sql(_TIMED_ROWS, size)})"
    for name, size in (("20s", 20_000), ("1m", 60_000), ("1h", 3_600_000), ("1d", 86_400_000))
)

_MERGE_TEMPLATE = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY window_start, window_end, key
    ORDER BY v DESC NULLS LAST, t DESC NULLS LAST) AS rn
  FROM ({parts})
)
SELECT window_start, window_end, key, v AS max_value,
       CASE WHEN v IS NULL OR t IS NULL THEN NULL ELSE make_timestamptz(t * 1000) END
         AS original_time,
       make_timestamptz(((epoch_us(window_end) // 1000) - 1) * 1000) AS final_time
FROM ranked WHERE rn = 1
"""

_PARTIALS = """
SELECT "window"."start" AS window_start, "window"."end" AS window_end, key,
       CASE WHEN best IS NOT NULL AND best['value'] IS NOT NULL THEN best['value'] END AS v,
       CASE WHEN best IS NOT NULL AND best['value'] IS NOT NULL
            THEN (epoch_us(best['original_time']) // 1000) END AS t
FROM partial_peaks
"""

MERGE_PARTIAL_RESULTS_SQL = _MERGE_TEMPLATE.format(parts=_PARTIALS)

PEAK_TABLE_UPSERT_SQL = _MERGE_TEMPLATE.format(
    parts=_PARTIALS
    + " UNION ALL SELECT window_start, window_end, key, max_value AS v, "
    + "(epoch_us(original_time) // 1000) AS t FROM ("
    + KEYED_ARGMAX_SQL
    + ")"
)

COUNT_PANES_SQL = """
WITH r AS (
  SELECT seq, batch_id, key, value, (epoch_us(event_time) // 1000) AS t
  FROM keyed_records WHERE event_time IS NOT NULL
), o AS (
  SELECT *, t - t % 20000 AS ws,
         row_number() OVER (PARTITION BY t - t % 20000, key ORDER BY batch_id, seq) - 1 AS pos
  FROM r
), p AS (
  SELECT ws, key, CAST(pos // 10 AS INTEGER) AS pane, value, t,
         count(*) OVER (PARTITION BY ws, key, pos // 10) AS n,
         row_number() OVER (PARTITION BY ws, key, pos // 10
                            ORDER BY value DESC NULLS LAST, t DESC) AS rn
  FROM o
)
SELECT make_timestamptz(ws * 1000) AS window_start, key, pane, CAST(n AS INTEGER) AS pane_rows,
       value AS max_value,
       CASE WHEN value IS NULL THEN NULL ELSE make_timestamptz(t * 1000) END AS original_time
FROM p WHERE rn = 1
"""

DROP_LATE_RECORDS_SQL = f"""
WITH {_REPLAY_MARKS}
SELECT seq, batch_id, key, value, make_timestamptz(t * 1000) AS event_time
FROM j WHERE wm IS NULL OR ws + 20000 > wm
"""

LATE_RECORDS_DROPPED_SQL = f"""
WITH {_REPLAY_MARKS}
SELECT seq, batch_id, key, value, make_timestamptz(t * 1000) AS event_time,
       make_timestamptz(ws * 1000) AS window_start, make_timestamptz(wm * 1000) AS watermark
FROM j WHERE wm IS NOT NULL AND ws + 20000 <= wm
"""

_ACCEPTED_ROWS = f"""
WITH {_REPLAY_MARKS}
SELECT key, value, t FROM j WHERE wm IS NULL OR ws + 20000 > wm
"""

REPLAY_PEAKS_SQL = _peaks_sql(_ACCEPTED_ROWS, 20_000)

WINDOW_EMISSION_LOG_SQL = f"""
WITH {_REPLAY_MARKS}, res AS ({REPLAY_PEAKS_SQL})
SELECT res.*,
       (SELECT min(b.batch_id) FROM b WHERE b.bmax >= (epoch_us(res.window_end) // 1000)) AS emit_batch
FROM res
"""

CONSUMER_START_OFFSETS_SQL = """
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM topic_records GROUP BY topic, "partition"
), c AS (
  SELECT topic, "partition", committed_offset,
         row_number() OVER (PARTITION BY topic, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM committed_offsets WHERE group_id = 'test'
)
SELECT b.topic, b."partition",
       CASE WHEN c.committed_offset BETWEEN b.earliest AND b.end_offset
            THEN c.committed_offset ELSE b.end_offset END AS start_offset,
       coalesce(c.committed_offset BETWEEN b.earliest AND b.end_offset, false) AS from_commit
FROM bounds b LEFT JOIN c ON c.topic = b.topic AND c."partition" = b."partition" AND c.rn = 1
"""

QUARANTINE_BAD_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key,
       CAST(octet_length(value) AS INTEGER) AS value_length, "timestamp"
FROM topic_records WHERE value IS NOT NULL AND octet_length(value) <> 4
"""

KEY_FANOUT_SQL = """
SELECT seq, CAST(k AS VARCHAR) AS key, value, event_time
FROM (SELECT seq, value, event_time, unnest(range(5)) AS k FROM keyed_records)
"""

TOPIC_PUBLISH_SQL = """
SELECT encode(key) AS key,
       CASE WHEN value IS NULL THEN NULL
            ELSE unhex(lpad(to_hex((CAST(value AS BIGINT) + 4294967296) % 4294967296), 8, '0'))
       END AS value,
       'peak-input' AS topic
FROM keyed_records
"""

_ISO = "'%Y-%m-%dT%H:%M:%S.%gZ'"

FORMAT_RESULT_LINES_SQL = f"""
SELECT "window"."start" AS window_start, key,
       CASE WHEN best IS NULL THEN 'KV{{' || coalesce(key, 'null') || ', null}}'
            ELSE 'KV{{' || coalesce(key, 'null') || ', ('
                 || coalesce(CAST(best['value'] AS VARCHAR), 'null') || ','
                 || coalesce(strftime(make_timestamp((epoch_us(best['original_time']) // 1000) * 1000), {_ISO}),
                             'null')
                 || ')}}' END AS line
FROM partial_peaks
"""

# The export line of a published peak.
RESULT_LINE_SQL = f"""CASE WHEN max_value IS NULL THEN 'KV{{' || coalesce(key, 'null') || ', null}}'
            ELSE 'KV{{' || coalesce(key, 'null') || ', (' || CAST(max_value AS VARCHAR) || ','
                 || strftime(make_timestamp((epoch_us(original_time) // 1000) * 1000), {_ISO}) || ')}}'
       END"""

WINDOWED_TEXT_SINK_SQL = f"""
SELECT (epoch_us(window_start) // 1000) AS window_start_ms, {RESULT_LINE_SQL} AS line
FROM ({KEYED_ARGMAX_SQL})
"""

CONSUMER_LAG_SQL = """
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM topic_records GROUP BY topic, "partition"
), c AS (
  SELECT group_id, topic, "partition", committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM committed_offsets
), s AS (
  SELECT c.group_id, b.topic, b."partition", b.end_offset,
         c.committed_offset BETWEEN b.earliest AND b.end_offset AS from_commit,
         CASE WHEN c.committed_offset BETWEEN b.earliest AND b.end_offset
              THEN c.committed_offset ELSE b.end_offset END AS start_offset
  FROM c JOIN bounds b ON b.topic = c.topic AND b."partition" = c."partition"
  WHERE c.rn = 1
)
SELECT group_id, topic, "partition", end_offset, start_offset, from_commit,
       end_offset - start_offset AS lag
FROM s
"""

LATE_SHARE_BY_KEY_SQL = f"""
WITH {_REPLAY_MARKS},
  l AS (SELECT *, wm IS NOT NULL AND ws + 20000 <= wm AS late FROM j)
SELECT make_timestamptz((t - t % 3600000) * 1000) AS hour, key,
       count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       max(CASE WHEN late THEN wm - t END) AS max_lateness_ms
FROM l GROUP BY t - t % 3600000, key
"""

DUPLICATE_DELIVERIES_SQL = """
WITH per_record AS (
  SELECT topic, "partition", "offset", count(*) AS deliveries,
         min(epoch_us("timestamp") // 1000) AS t
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic, make_timestamptz((t - t % 3600000) * 1000) AS hour, count(*) AS records,
       sum(deliveries) AS deliveries, count(*) FILTER (WHERE deliveries > 1) AS repeated_records,
       max(deliveries) AS max_deliveries
FROM per_record GROUP BY topic, t - t % 3600000
"""

SILENT_KEYS_SQL = """
WITH r AS (
  SELECT key, epoch_us(event_time) // 1000 AS t FROM keyed_records WHERE event_time IS NOT NULL
), g AS (
  SELECT key, t, lead(t) OVER (PARTITION BY key ORDER BY t) AS following FROM r
), s AS (
  SELECT *, coalesce(following, (SELECT max(t) FROM r)) - t AS silent_ms FROM g
)
SELECT key, make_timestamptz(t * 1000) AS silent_from, make_timestamptz(following * 1000) AS silent_until, silent_ms
FROM s WHERE silent_ms > 86400000
"""

# Every delay replays the archive on its own.
LATENESS_TRADEOFF_SQL = f"""
WITH {_REPLAY_MARKS},
  d AS (SELECT unnest([0, 60000, 1200000, 21600000, 172800000]) AS delay_ms),
  a AS (SELECT d.delay_ms, j.*, wm IS NULL OR ws + 20000 > wm - delay_ms AS accepted FROM j CROSS JOIN d),
  p AS (
    SELECT delay_ms, ws, key, bool_or(accepted) AS there,
           max(value::HUGEINT * 1000000000000000 + t) AS peak,
           max(value::HUGEINT * 1000000000000000 + t) FILTER (accepted) AS published,
           count(*) FILTER (NOT accepted) AS dropped
    FROM a GROUP BY ALL)
SELECT delay_ms::BIGINT AS delay_ms, sum(dropped)::BIGINT AS dropped_rows, count(*) FILTER (NOT there) AS missing_peaks,
       count(*) FILTER (there AND published IS DISTINCT FROM peak) AS wrong_peaks
FROM p GROUP BY delay_ms
"""

ARCHIVE_GAPS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", timestamp FROM topic_records
), n AS (
  SELECT *, lead("offset") OVER w AS following, lead(timestamp) OVER w AS time_after
  FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset" + 1 AS first_missing, following - 1 AS last_missing,
       following - "offset" - 1 AS missing, timestamp AS time_before, time_after
FROM n WHERE following > "offset" + 1
"""

AUDIT_STORED_PEAKS_SQL = f"""
WITH s AS (SELECT *, true AS here FROM ({MERGE_PARTIAL_RESULTS_SQL})),
  t AS (SELECT *, true AS here FROM ({KEYED_ARGMAX_SQL}))
SELECT coalesce(s.window_start, t.window_start) AS window_start, coalesce(s.window_end, t.window_end) AS window_end,
       coalesce(s.key, t.key) AS key,
       CASE WHEN s.here IS NULL THEN 'missing' WHEN t.here IS NULL THEN 'extra' ELSE 'different' END AS status,
       s.max_value AS stored_value, s.original_time AS stored_time, t.max_value AS true_value, t.original_time AS true_time
FROM s FULL JOIN t ON s.window_start = t.window_start AND s.window_end = t.window_end AND s.key IS NOT DISTINCT FROM t.key
WHERE s.here IS NULL OR t.here IS NULL OR s.max_value IS DISTINCT FROM t.max_value
   OR s.original_time IS DISTINCT FROM t.original_time
"""

# Keys with a line break are split over several lines, which are no peaks.
LOAD_TEXT_EXPORTS_SQL = f"""
SELECT window_start, window_end, CASE WHEN key <> 'null' THEN key END AS key, max_value, original_time
FROM ({KEYED_ARGMAX_SQL}) WHERE key IS NULL OR NOT regexp_matches(key, '[\n\r]')
"""
