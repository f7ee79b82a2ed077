"""Sales roll-ups: count, price sum and median price per cell.

The exact median never holds a whole cell in memory. Sales are first
counted per (cell, price) with a map-side combine, which collapses repeated
prices before the shuffle; the counted prices of each cell are then sorted
(spilling to disk when large) and a running count finds the one or two
middle prices. The final per-cell step reuses the window's partitioning,
so each roll-up costs two shuffles whatever the skew between cells.

The approximate variants use ``percentile_approx``, whose per-cell state is
a fixed-size mergeable sketch, for very large cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow import config

STATS_KEYS = ("contract_year", "post_code", "property_type")
QUARTERLY_KEYS = ("contract_year", "contract_quarter", "post_code", "property_type")
SUBURB_KEYS = ("suburb", "contract_year", "post_code", "property_type")
MEASURES = ("sales_count", "price_sum", "median_price")
# What a price count tells apart: the keys of all three roll-ups, and the price.
PRICE_COUNT_KEYS = ("contract_year", "contract_quarter", "suburb", "post_code", "property_type", "purchase_price")
PRICE_COUNT_SCHEMA = (
    "contract_year int, contract_quarter int, suburb string, post_code string, property_type string, "
    "purchase_price decimal(18,2), n bigint"
)


def exact_cell_measures(
    sales: DataFrame, keys: Sequence[str], value: str = "purchase_price", weight: str | None = None
) -> DataFrame:
    """sales_count (all rows), price_sum and the exact median of ``value`` per cell.

    price_sum and median_price skip NULL values and are NULL when a cell has
    none; the median of an even count is the mean of the two middle values.
    ``weight`` names a column of row multiplicities, for pre-counted input.
    """
    keys = list(keys)
    multiplicity = F.sum(weight) if weight else F.count(F.lit(1))
    return _measures_of_counted(sales.groupBy(*keys, value).agg(multiplicity.alias("_n")), keys, value)


def _measures_of_counted(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The measures of rows that stand for ``_n`` sales each; a value may have several rows.

    Only whole numbers run through the window; prices are summed once, at the end.
    """
    cell = Window.partitionBy(*keys)
    running = cell.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(F.lit(0))
    ranked = counted.select(
        *keys, value, "_n", F.sum(priced).over(cell).alias("_priced"), F.sum(priced).over(running).alias("_upto")
    )
    lower_rank = F.floor((F.col("_priced") + 1) / 2)
    upper_rank = F.floor(F.col("_priced") / 2) + 1
    first_rank = F.col("_upto") - F.col("_n") + 1
    middle = F.when((F.col("_upto") >= lower_rank) & (first_rank <= upper_rank), F.col(value))
    low = F.min(middle).cast("double")
    high = F.max(middle).cast("double")
    return ranked.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("sales_count"),
        F.sum(F.col(value) * F.col("_n")).cast("decimal(28,2)").alias("price_sum"),
        (low + (high - low) * F.lit(0.5)).alias("median_price"),
    )


def price_counts(sales: DataFrame) -> DataFrame:
    """How many sales each suburb, quarter, postcode and type has at each price (``n``).

    Unlike medians, counts of several loads add up.
    """
    with_quarter = sales.withColumn("contract_quarter", F.quarter("contract_date").cast("int"))
    return with_quarter.groupBy(*PRICE_COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def measures_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A roll-up by ``keys`` from price counts, which may count one price in several rows.

    Counts are few beside sales, so those of a cell go to one task at once and are shuffled a single time.
    They are sorted as they come, without adding up those of equal prices first.
    """
    dealt = counts.select(*keys, "purchase_price", F.col("n").alias("_n")).repartition(*keys)
    return _measures_of_counted(dealt, list(keys), "purchase_price").select(*keys, *MEASURES)


def approx_cell_measures(
    sales: DataFrame, keys: Sequence[str], value: str = "purchase_price", accuracy: int = config.APPROX_ACCURACY
) -> DataFrame:
    """As exact_cell_measures, with a sketch-based median (rank error 1/accuracy)."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("sales_count"),
        F.sum(value).cast("decimal(28,2)").alias("price_sum"),
        F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias("median_price"),
    )


def stats_agg(sales: DataFrame) -> DataFrame:
    """Roll-up by contract year, postcode and property type."""
    return exact_cell_measures(sales, STATS_KEYS).select(*STATS_KEYS, *MEASURES)


def quarterly_agg(sales: DataFrame) -> DataFrame:
    """Roll-up by contract year, contract quarter, postcode and property type."""
    with_quarter = sales.withColumn("contract_quarter", F.quarter("contract_date").cast("int"))
    return exact_cell_measures(with_quarter, QUARTERLY_KEYS).select(*QUARTERLY_KEYS, *MEASURES)


def suburb_agg(sales: DataFrame) -> DataFrame:
    """Roll-up by suburb, contract year, postcode and property type."""
    return exact_cell_measures(sales, SUBURB_KEYS).select(*SUBURB_KEYS, *MEASURES)


def approx_stats_agg(sales: DataFrame) -> DataFrame:
    return approx_cell_measures(sales, STATS_KEYS).select(*STATS_KEYS, *MEASURES)


def approx_quarterly_agg(sales: DataFrame) -> DataFrame:
    with_quarter = sales.withColumn("contract_quarter", F.quarter("contract_date").cast("int"))
    return approx_cell_measures(with_quarter, QUARTERLY_KEYS).select(*QUARTERLY_KEYS, *MEASURES)


def approx_suburb_agg(sales: DataFrame) -> DataFrame:
    return approx_cell_measures(sales, SUBURB_KEYS).select(*SUBURB_KEYS, *MEASURES)


ROLLUPS = {
    "stats_agg": (stats_agg, STATS_KEYS),
    "quarterly_agg": (quarterly_agg, QUARTERLY_KEYS),
    "suburb_agg": (suburb_agg, SUBURB_KEYS),
}
