"""The weekly headline history as DuckDB SQL, for the test suite.

A direct statement of the rule: every Monday of the raw table's load
period is joined to every readable line dated on or before it.
"""

from __future__ import annotations

WEEKLY_HEADLINE_HISTORY_SQL = """
    WITH span AS (
        SELECT CAST(min(ingested_at) AS DATE) AS lo, CAST(max(ingested_at) AS DATE) AS hi FROM raw_lines
    ), mondays AS (
        SELECT CAST(unnest(generate_series(lo + CAST((8 - isodow(lo)) % 7 AS INTEGER), hi, INTERVAL 7 DAY)) AS DATE)
               AS as_of
        FROM span
    ), readable AS (
        SELECT * FROM classified WHERE status <> 'quarantine' AND contract_date IS NOT NULL
    ), cells AS (
        SELECT m.as_of, r.contract_year, r.post_code, r.property_type,
               count(*) AS n, sum(r.purchase_price) AS s,
               quantile_cont(CAST(r.purchase_price AS DOUBLE), 0.5) AS med
        FROM mondays m JOIN readable r ON r.contract_date <= m.as_of
        WHERE r.contract_year BETWEEN 1990 AND year(m.as_of)
          AND r.post_code IN (SELECT CAST(range AS VARCHAR) FROM range(2000, 3001))
          AND r.property_type IN ('House', 'Unit')
        GROUP BY m.as_of, r.contract_year, r.post_code, r.property_type
    )
    SELECT m.as_of, CAST(sum(c.n) AS BIGINT) AS total_sales,
           CAST(sum(c.s) AS DOUBLE) / nullif(CAST(sum(c.n) AS DOUBLE), 0) AS average_price,
           quantile_cont(c.med, 0.5) AS median_price
    FROM mondays m LEFT JOIN cells c ON c.as_of = m.as_of
    GROUP BY m.as_of
    """
