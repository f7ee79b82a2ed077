"""The roll-ups and dashboard queries as DuckDB SQL, for the test suite.

They start from the parsed lines of ``normalize.classify_lines``, given as the
view ``classified``, and state the three roll-ups and the default (unfiltered)
dashboard selection.
"""

from __future__ import annotations

SALES_CTES = """
params AS (SELECT CAST(max(ingested_at) AS DATE) AS as_of FROM raw_lines),
sales AS (SELECT * FROM classified WHERE status = 'sale')
"""


def _rollup(keys: str) -> str:
    return f"""
    SELECT {keys},
           CAST(count(*) AS BIGINT) AS sales_count,
           CAST(sum(purchase_price) AS DECIMAL(28,2)) AS price_sum,
           quantile_cont(CAST(purchase_price AS DOUBLE), 0.5) AS median_price
    FROM sales GROUP BY {keys}
    """


ROLLUP_CTES = f"""
stats_agg AS ({_rollup("contract_year, post_code, property_type")}),
quarterly_agg AS ({_rollup("contract_year, contract_quarter, post_code, property_type")}),
suburb_agg AS ({_rollup("suburb, contract_year, post_code, property_type")}),
default_postcodes AS (SELECT CAST(range AS VARCHAR) AS post_code FROM range(2000, 3001)),
stats_passing AS (
    SELECT * FROM stats_agg
    WHERE contract_year BETWEEN 1990 AND (SELECT year(as_of) FROM params)
      AND post_code IN (SELECT post_code FROM default_postcodes) AND property_type IN ('House', 'Unit')
),
quarterly_passing AS (
    SELECT * FROM quarterly_agg
    WHERE contract_year BETWEEN 1990 AND (SELECT year(as_of) FROM params)
      AND post_code IN (SELECT post_code FROM default_postcodes) AND property_type IN ('House', 'Unit')
),
suburb_passing AS (
    SELECT * FROM suburb_agg
    WHERE contract_year BETWEEN 1990 AND (SELECT year(as_of) FROM params)
      AND post_code IN (SELECT post_code FROM default_postcodes) AND property_type IN ('House', 'Unit')
),
top_ten AS (
    SELECT CAST(row_number() OVER (ORDER BY sales_count DESC, suburb ASC NULLS LAST) AS INTEGER) AS rank,
           suburb, sales_count
    FROM (SELECT suburb, CAST(sum(sales_count) AS BIGINT) AS sales_count FROM suburb_passing GROUP BY suburb)
    ORDER BY sales_count DESC, suburb ASC NULLS LAST
    LIMIT 10
),
suburb_stats AS (
    SELECT suburb, property_type, CAST(sum(sales_count) AS BIGINT) AS sales_count,
           quantile_cont(median_price, 0.5) AS median_price
    FROM suburb_passing WHERE suburb IN (SELECT suburb FROM top_ten)
    GROUP BY suburb, property_type
),
headline AS (
    SELECT CAST(sum(sales_count) AS BIGINT) AS total_sales,
           CAST(sum(price_sum) AS DOUBLE) / nullif(CAST(sum(sales_count) AS DOUBLE), 0) AS average_price,
           quantile_cont(median_price, 0.5) AS median_price
    FROM stats_passing
)
"""


def _compose(select: str) -> str:
    """A full statement: the lines chain, the roll-up chain, then ``select``."""
    return f"WITH {SALES_CTES.strip()},\n{ROLLUP_CTES.strip()}\n{select.strip()}\n"


STATS_AGG_SQL = _compose("SELECT * FROM stats_agg")
QUARTERLY_AGG_SQL = _compose("SELECT * FROM quarterly_agg")
SUBURB_AGG_SQL = _compose("SELECT * FROM suburb_agg")

SALES_STATS_SQL = _compose("SELECT * FROM headline")

FORMAT_HEADLINE_SQL = _compose(
    """
    SELECT coalesce(printf('%,d', total_sales), '0') AS total_sales_text,
           CASE WHEN average_price IS NULL OR average_price = 0 THEN 'N/A'
                ELSE '$' || printf('%,d', CAST(round_even(average_price, 0) AS BIGINT)) END AS average_price_text,
           CASE WHEN median_price IS NULL OR median_price = 0 THEN 'N/A'
                ELSE '$' || printf('%,d', CAST(round_even(median_price, 0) AS BIGINT)) END AS median_price_text
    FROM headline
    """
)

PRICE_TRENDS_SQL = _compose(
    """
    SELECT contract_year, contract_quarter, property_type,
           'Q' || contract_quarter || ' ' || contract_year AS label,
           CAST(sum(sales_count) AS BIGINT) AS sales_count,
           quantile_cont(median_price, 0.5) AS median_price
    FROM quarterly_passing
    GROUP BY contract_year, contract_quarter, property_type
    ORDER BY contract_year, contract_quarter, property_type
    """
)

TOP_SUBURBS_SQL = _compose("SELECT rank, suburb, sales_count FROM top_ten")

SUBURB_STATS_SQL = _compose("SELECT * FROM suburb_stats")

SUBURB_SERIES_SQL = _compose(
    """
    SELECT CAST(dense_rank() OVER (ORDER BY total DESC, suburb ASC) AS INTEGER) AS suburb_rank,
           suburb, property_type, sales_count, median_price,
           least(median_price, 3000000.0) AS capped_price, median_price > 3000000.0 AS is_capped
    FROM (
        SELECT s.suburb, t.property_type,
               CAST(coalesce(st.sales_count, 0) AS BIGINT) AS sales_count,
               CAST(coalesce(st.median_price, 0) AS DOUBLE) AS median_price,
               sum(coalesce(st.sales_count, 0)) OVER (PARTITION BY s.suburb) AS total
        FROM (SELECT DISTINCT suburb FROM suburb_stats) s
        CROSS JOIN (VALUES ('House'), ('Unit')) t(property_type)
        LEFT JOIN suburb_stats st ON st.suburb = s.suburb AND st.property_type = t.property_type
    )
    """
)

RECENT_SALES_SQL = _compose(
    """
    SELECT CAST(row_number() OVER (ORDER BY settlement_date DESC NULLS LAST, contract_date DESC NULLS LAST,
                                   source_file, row_number, full_address) AS INTEGER) AS rank,
           settlement_date, contract_date, full_address, suburb, post_code, property_type, purchase_price,
           percent_interest_of_sale,
           coalesce(area_text, '') || ' ' || coalesce(area_type, '') AS area,
           coalesce(primary_purpose, '-') AS primary_purpose, coalesce(zone_code, '-') AS zone_code
    FROM sales WHERE settlement_date <= (SELECT as_of FROM params)
    ORDER BY rank LIMIT 50
    """
)
