"""The download plan as DuckDB SQL, for the test suite (default base URL)."""

from __future__ import annotations

ARCHIVE_MANIFEST_SQL = """
WITH runs AS (
    SELECT run_id, CAST(invoked_at AS DATE) AS d, coalesce(mode, 'last_week') AS m FROM selector_runs
    WHERE coalesce(mode, 'last_week') IN ('full', 'last_week')
),
bounds AS (
    SELECT run_id, d, m,
           CAST(date_trunc('week', d) AS DATE) AS last_monday,
           CAST(make_date(year(d), 1, 1) + INTERVAL ((8 - isodow(make_date(year(d), 1, 1))) % 7) DAY AS DATE)
               AS first_monday
    FROM runs
),
yearly AS (
    SELECT run_id, 'yearly' AS kind, CAST(y AS VARCHAR) || '.zip' AS file_name
    FROM bounds, range(1990, year(d)) t(y) WHERE m = 'full'
),
weekly_full AS (
    SELECT run_id, 'weekly' AS kind, strftime(w, '%Y%m%d') || '.zip' AS file_name
    FROM bounds, LATERAL (SELECT unnest(generate_series(first_monday, last_monday, INTERVAL 7 DAY)) AS w)
    WHERE m = 'full' AND first_monday <= last_monday
),
weekly_last AS (
    SELECT run_id, 'weekly' AS kind, strftime(last_monday, '%Y%m%d') || '.zip' AS file_name
    FROM bounds WHERE m = 'last_week'
)
SELECT run_id, kind, file_name, 'https://sales-feed.example/' || kind || '/' || file_name AS url
FROM (SELECT * FROM yearly UNION ALL SELECT * FROM weekly_full UNION ALL SELECT * FROM weekly_last)
"""
