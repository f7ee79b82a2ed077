"""The run-log reports as DuckDB SQL, for the test suite."""

from __future__ import annotations

STAGE_METRICS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM stage_events)
SELECT stage, CAST(count(*) AS BIGINT) AS invocations,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status = 'not_found') AS BIGINT) AS not_found,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS unrecorded
FROM e GROUP BY stage
"""

DEAD_LETTER_ITEMS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stage, item ORDER BY ts DESC, event_id DESC) AS pos,
           count(*) OVER (PARTITION BY stage, item) AS attempts,
           count(*) FILTER (WHERE status = 'error') OVER (PARTITION BY stage, item) AS failures
    FROM e
)
SELECT stage, item, CAST(attempts AS BIGINT) AS attempts, CAST(failures AS BIGINT) AS failures,
       error AS last_error, ts AS last_ts
FROM ranked WHERE pos = 1 AND status = 'error'
"""
