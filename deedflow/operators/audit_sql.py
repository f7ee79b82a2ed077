"""The raw-table quality reports as DuckDB SQL, for the test suite."""

from __future__ import annotations

DISTINCT_LINES_SQL = "SELECT DISTINCT row_number, source_file, raw_line FROM raw_lines"

RAW_LOAD_AUDIT_SQL = """
WITH firsts AS (
    SELECT source_file, row_number, raw_line, min(ingested_at) AS first_at
    FROM raw_lines GROUP BY source_file, row_number, raw_line
),
loads AS (
    SELECT source_file, ingested_at, CAST(count(*) AS BIGINT) AS raw_rows,
           CAST(count(DISTINCT (row_number, raw_line)) AS BIGINT) AS distinct_lines
    FROM raw_lines GROUP BY source_file, ingested_at
),
news AS (
    SELECT source_file, first_at AS ingested_at, CAST(count(*) AS BIGINT) AS new_lines
    FROM firsts GROUP BY source_file, first_at
)
SELECT l.source_file, l.ingested_at, l.raw_rows, l.distinct_lines, CAST(coalesce(n.new_lines, 0) AS BIGINT) AS new_lines
FROM loads l LEFT JOIN news n ON n.source_file = l.source_file AND n.ingested_at = l.ingested_at
"""

CROSS_FILE_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT row_number, source_file, raw_line FROM raw_lines)
SELECT raw_line, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS copies, min(source_file) AS first_file, max(source_file) AS last_file
FROM d GROUP BY raw_line HAVING count(DISTINCT source_file) >= 2
"""

FILE_QUALITY_REPORT_SQL = """
    WITH loaded AS (
        SELECT source_file, CAST(count(*) AS BIGINT) AS raw_rows,
               min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
        FROM raw_lines GROUP BY source_file
    ), lines AS (
        SELECT source_file, CAST(count(*) AS BIGINT) AS distinct_lines,
               CAST(count(*) FILTER (WHERE file_format = 'current_2001_to_present') AS BIGINT) AS current_lines,
               CAST(count(*) FILTER (WHERE file_format = 'archived_1990_to_2001') AS BIGINT) AS archived_lines,
               CAST(count(*) FILTER (WHERE status = 'quarantine') AS BIGINT) AS quarantined,
               CAST(count(*) FILTER (WHERE status = 'sale') AS BIGINT) AS sales,
               CAST(count(*) FILTER (WHERE status = 'held_back') AS BIGINT) AS held_back
        FROM classified GROUP BY source_file
    )
    SELECT l.source_file, l.raw_rows, c.distinct_lines, c.current_lines, c.archived_lines,
           c.quarantined, c.sales, c.held_back, l.first_ingested, l.last_ingested
    FROM loaded l JOIN lines c ON c.source_file = l.source_file
    """

LOAD_LAG_REPORT_SQL = """
    WITH loads AS (
        SELECT source_file, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
        FROM raw_lines GROUP BY source_file
    ), contracts AS (
        SELECT source_file, CAST(count(*) AS BIGINT) AS dated_lines,
               min(contract_date) AS oldest_contract, max(contract_date) AS newest_contract
        FROM classified WHERE status <> 'quarantine' AND contract_date IS NOT NULL
        GROUP BY source_file
    )
    SELECT l.source_file, l.first_ingested, l.last_ingested,
           CAST(coalesce(c.dated_lines, 0) AS BIGINT) AS dated_lines, c.oldest_contract, c.newest_contract,
           CAST(date_diff('day', c.newest_contract, CAST(l.first_ingested AS DATE)) AS INTEGER) AS lag_days
    FROM loads l LEFT JOIN contracts c ON c.source_file = l.source_file
    """
