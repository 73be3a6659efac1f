"""Reference SQL (DuckDB) for the streaming queries in ``queries.py``: what a
batch-order replay of ``keyed_records`` must emit once every window closes."""

from __future__ import annotations

from windowpeak.plans.queries_sql import (
    _ACCEPTED_ROWS,
    _REPLAY_MARKS,
    KEYED_ARGMAX_SQL,
    LATE_RECORDS_DROPPED_SQL,
    REPLAY_PEAKS_SQL,
    RESULT_LINE_SQL,
    _peaks_sql,
)

REPLAY_PEAK_STREAM_SQL = REPLAY_PEAKS_SQL

LATE_RECORDS_DROPPED_STREAM_SQL = LATE_RECORDS_DROPPED_SQL

# Repairing the replay's peaks with its late rows gives the peaks of all rows.
LATE_REPAIR_MERGE_SQL = KEYED_ARGMAX_SQL

# Second stage over 1 minute windows: the peak of the accepted rows per minute.
CHAINED_PEAK_STREAM_SQL = _peaks_sql(_ACCEPTED_ROWS, 60_000)

TOPIC_SOURCE_SQL = "SELECT * FROM topic_records WHERE topic = 'peak-input'"

# Panes of 10 accepted rows per window and key, in arrival order.
COUNT_PANES_STREAM_SQL = f"""
WITH {_REPLAY_MARKS},
  a AS (SELECT * FROM j WHERE wm IS NULL OR ws + 20000 > wm),
  o AS (SELECT *, row_number() OVER (PARTITION BY ws, key ORDER BY batch_id, seq) - 1 AS pos FROM a),
  p AS (
    SELECT ws, key, CAST(pos // 10 AS INTEGER) AS pane, value, t,
           count(*) OVER (PARTITION BY ws, key, pos // 10) AS n,
           row_number() OVER (PARTITION BY ws, key, pos // 10
                              ORDER BY value DESC NULLS LAST, t DESC) AS rn
    FROM o)
SELECT make_timestamptz(ws * 1000) AS window_start, key, pane, CAST(n AS INTEGER) AS pane_rows,
       value AS max_value,
       CASE WHEN value IS NULL THEN NULL ELSE make_timestamptz(t * 1000) END AS original_time
FROM p WHERE rn = 1
"""

# Rows that a delay of one hour accepts, in windows that the last record closes.
_LIVE_ROWS = f"""
WITH {_REPLAY_MARKS}
SELECT key, value, t FROM j
WHERE (wm IS NULL OR ws + 20000 > wm - 3600000) AND ws + 20000 <= (SELECT max(t) FROM r) - 3600000
"""
LIVE_PEAK_JOB_SQL = f"SELECT *, {RESULT_LINE_SQL} AS line FROM ({_peaks_sql(_LIVE_ROWS, 20_000)})"
