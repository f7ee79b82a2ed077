"""The per-request dashboard queries as DuckDB SQL, for the test suite.

Requests are resolved with list functions and matched to roll-up cells by
list membership, a direct statement of the filter rule.
"""

from __future__ import annotations

from deedflow.operators.rollups_sql import ROLLUP_CTES, SALES_CTES

RESOLVED_CTE = r"""
resolved AS (
    SELECT request_id,
           CASE WHEN years IS NULL OR len(years) = 0
                THEN range(1990, (SELECT year(as_of) FROM params) + 1)
                ELSE list_sort(list_distinct(years)) END AS years,
           CASE WHEN postcodes IS NULL OR len(postcodes) = 0
                THEN list_transform(range(2000, 3001), lambda x: CAST(x AS VARCHAR))
                ELSE list_sort(list_distinct(postcodes)) END AS postcodes,
           CASE WHEN property_types IS NULL OR len(property_types) = 0
                THEN ['House', 'Unit']
                ELSE list_sort(list_distinct(property_types)) END AS property_types
    FROM filter_sets
)
"""

REQUEST_CTES = RESOLVED_CTE.rstrip() + r""",
req_stats AS (
    SELECT r.request_id, s.* FROM resolved r JOIN stats_agg s
      ON list_contains(r.years, s.contract_year) AND list_contains(r.postcodes, s.post_code)
     AND list_contains(r.property_types, s.property_type)
),
req_quarterly AS (
    SELECT r.request_id, s.* FROM resolved r JOIN quarterly_agg s
      ON list_contains(r.years, s.contract_year) AND list_contains(r.postcodes, s.post_code)
     AND list_contains(r.property_types, s.property_type)
),
req_suburb AS (
    SELECT r.request_id, s.* FROM resolved r JOIN suburb_agg s
      ON list_contains(r.years, s.contract_year) AND list_contains(r.postcodes, s.post_code)
     AND list_contains(r.property_types, s.property_type)
),
req_top AS (
    SELECT request_id, suburb FROM (
        SELECT request_id, suburb,
               row_number() OVER (PARTITION BY request_id ORDER BY n DESC, suburb ASC NULLS LAST) AS rank
        FROM (SELECT request_id, suburb, sum(sales_count) AS n FROM req_suburb GROUP BY request_id, suburb)
    ) WHERE rank <= 10
),
req_suburb_stats AS (
    SELECT s.request_id, s.suburb, s.property_type, CAST(sum(s.sales_count) AS BIGINT) AS sales_count,
           quantile_cont(s.median_price, 0.5) AS median_price
    FROM req_suburb s JOIN req_top t ON s.request_id = t.request_id AND s.suburb = t.suburb
    GROUP BY s.request_id, s.suburb, s.property_type
),
req_headline AS (
    SELECT f.request_id,
           CAST(sum(s.sales_count) AS BIGINT) AS total_sales,
           CAST(sum(s.price_sum) AS DOUBLE) / nullif(CAST(sum(s.sales_count) AS DOUBLE), 0) AS average_price,
           quantile_cont(s.median_price, 0.5) AS median_price
    FROM filter_sets f LEFT JOIN req_stats s ON s.request_id = f.request_id
    GROUP BY f.request_id
)
"""


def _compose(select: str) -> str:
    return (
        f"WITH {SALES_CTES.strip()},\n{ROLLUP_CTES.strip()},\n{REQUEST_CTES.strip()}\n{select.strip()}\n"
    )


APPLY_FILTERS_SQL = (
    "WITH params AS (SELECT CAST(max(ingested_at) AS DATE) AS as_of FROM raw_lines),\n"
    + RESOLVED_CTE.strip()
    + "\nSELECT request_id, years, postcodes, property_types FROM resolved"
)

FILTER_SET_CELL_COUNTS_SQL = _compose(
    """
    SELECT f.request_id,
           CAST((SELECT count(*) FROM req_stats s WHERE s.request_id = f.request_id) AS BIGINT) AS stats_cells,
           CAST((SELECT count(*) FROM req_quarterly s WHERE s.request_id = f.request_id) AS BIGINT) AS quarterly_cells,
           CAST((SELECT count(*) FROM req_suburb s WHERE s.request_id = f.request_id) AS BIGINT) AS suburb_cells,
           CAST(coalesce((SELECT sum(sales_count) FROM req_stats s WHERE s.request_id = f.request_id), 0) AS BIGINT)
               AS selected_sales
    FROM filter_sets f
    """
)

FILTER_SET_HEADLINES_SQL = _compose(
    """
    SELECT request_id, total_sales, average_price, median_price,
           coalesce(printf('%,d', total_sales), '0') AS total_sales_text,
           CASE WHEN average_price IS NULL OR average_price = 0 THEN 'N/A'
                ELSE '$' || printf('%,d', CAST(round_even(average_price, 0) AS BIGINT)) END AS average_price_text,
           CASE WHEN median_price IS NULL OR median_price = 0 THEN 'N/A'
                ELSE '$' || printf('%,d', CAST(round_even(median_price, 0) AS BIGINT)) END AS median_price_text
    FROM req_headline
    """
)

FILTER_SET_TRENDS_SQL = _compose(
    """
    SELECT request_id, contract_year, contract_quarter, property_type,
           'Q' || contract_quarter || ' ' || contract_year AS label,
           CAST(sum(sales_count) AS BIGINT) AS sales_count,
           quantile_cont(median_price, 0.5) AS median_price
    FROM req_quarterly
    GROUP BY request_id, contract_year, contract_quarter, property_type
    """
)

FILTER_SET_TOP_SUBURBS_SQL = _compose(
    "SELECT request_id, suburb, property_type, sales_count, median_price FROM req_suburb_stats"
)

FILTER_SET_SUBURB_SERIES_SQL = _compose(
    """
    SELECT request_id,
           CAST(dense_rank() OVER (PARTITION BY request_id ORDER BY total DESC, suburb ASC) AS INTEGER) AS suburb_rank,
           suburb, property_type, sales_count, median_price,
           least(median_price, 3000000.0) AS capped_price, median_price > 3000000.0 AS is_capped
    FROM (
        SELECT s.request_id, s.suburb, t.property_type,
               CAST(coalesce(st.sales_count, 0) AS BIGINT) AS sales_count,
               CAST(coalesce(st.median_price, 0) AS DOUBLE) AS median_price,
               sum(coalesce(st.sales_count, 0)) OVER (PARTITION BY s.request_id, s.suburb) AS total
        FROM (SELECT DISTINCT request_id, suburb FROM req_suburb_stats) s
        CROSS JOIN (VALUES ('House'), ('Unit')) t(property_type)
        LEFT JOIN req_suburb_stats st
          ON st.request_id = s.request_id AND st.suburb = s.suburb AND st.property_type = t.property_type
    )
    """
)
