"""Dashboard queries over the roll-ups, for one filter selection.

Each query reads the roll-up whose grain it needs, because the reported
median is the unweighted median of cell medians and changes with the grain.
The filter lists become ``IN`` sets that Spark evaluates as hash look-ups
and pushes into the Parquet scan of a stored roll-up.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow import config


def default_years(as_of: dt.date) -> list[int]:
    return list(range(config.FIRST_SALE_YEAR, as_of.year + 1))


def default_postcodes() -> list[str]:
    low, high = config.POSTCODE_RANGE
    return [str(code) for code in range(low, high + 1)]


def default_property_types() -> list[str]:
    return list(config.PROPERTY_TYPES)


@dataclasses.dataclass(frozen=True)
class FilterSet:
    """Selected contract years, postcodes and property types.

    An empty or missing list means every default value. Values are kept as
    given, without trimming or case folding; values outside the defaults
    simply match nothing.
    """

    years: tuple[int, ...] = ()
    postcodes: tuple[str, ...] = ()
    property_types: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        years: Iterable[int] | None = None,
        postcodes: Iterable[str] | None = None,
        property_types: Iterable[str] | None = None,
    ) -> FilterSet:
        return cls(tuple(years or ()), tuple(postcodes or ()), tuple(property_types or ()))

    def resolved(self, as_of: dt.date) -> tuple[list[int], list[str], list[str]]:
        years = sorted(set(self.years)) if self.years else default_years(as_of)
        postcodes = sorted(set(self.postcodes)) if self.postcodes else default_postcodes()
        types = sorted(set(self.property_types)) if self.property_types else default_property_types()
        return years, postcodes, types

    def predicate(self, as_of: dt.date) -> Column:
        years, postcodes, types = self.resolved(as_of)
        return (
            F.col("contract_year").isin(years)
            & F.col("post_code").isin(postcodes)
            & F.col("property_type").isin(types)
        )


def apply_filter(rollup: DataFrame, filters: FilterSet, as_of: dt.date) -> DataFrame:
    return rollup.where(filters.predicate(as_of))


def median_of(column: str) -> Column:
    """Exact median of a column of cell medians (NULLs skipped), as a double."""
    return F.median(F.col(column)).cast("double")


def headline(cells: DataFrame) -> DataFrame:
    """Total sales, average over all sales, and median of the cell medians."""
    return cells.agg(
        F.sum("sales_count").cast("bigint").alias("total_sales"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("sales_count").cast("double")).alias("average_price"),
        median_of("median_price").alias("median_price"),
    )


def sales_stats(stats: DataFrame, filters: FilterSet, as_of: dt.date) -> DataFrame:
    """One row of headline figures for the filtered stats roll-up."""
    return headline(apply_filter(stats, filters, as_of))


def quarter_label(quarter: Column, year: Column) -> Column:
    return F.format_string("Q%d %d", quarter, year)


def trends(cells: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """Count and median of cell medians per year, quarter and type (plus ``group``)."""
    group = list(group)
    keys = [*group, "contract_year", "contract_quarter", "property_type"]
    return cells.groupBy(*keys).agg(
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        median_of("median_price").alias("median_price"),
    ).select(
        *keys,
        quarter_label(F.col("contract_quarter"), F.col("contract_year")).alias("label"),
        "sales_count",
        "median_price",
    )


def price_trends(quarterly: DataFrame, filters: FilterSet, as_of: dt.date) -> DataFrame:
    """Quarterly volume and median of cell medians per type, in time order."""
    return trends(apply_filter(quarterly, filters, as_of)).orderBy(
        "contract_year", "contract_quarter", "property_type"
    )


def suburb_order(count: str = "sales_count") -> list[Column]:
    return [F.col(count).desc(), F.col("suburb").asc_nulls_last()]


def top_suburb_counts(cells: DataFrame, k: int = config.TOP_SUBURBS, group: Iterable[str] = ()) -> DataFrame:
    """The ``k`` suburbs with most sales per ``group``, ranked; NULL suburb is one group."""
    group = list(group)
    totals = cells.groupBy(*group, "suburb").agg(F.sum("sales_count").cast("bigint").alias("sales_count"))
    if not group:
        ranked = totals.orderBy(*suburb_order()).limit(k)
        return ranked.select(
            F.row_number().over(Window.orderBy(*suburb_order())).cast("int").alias("rank"), "suburb", "sales_count"
        )
    window = Window.partitionBy(*group).orderBy(*suburb_order())
    return (
        totals.withColumn("rank", F.row_number().over(window).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group, "rank", "suburb", "sales_count")
    )


def top_suburbs(suburbs: DataFrame, filters: FilterSet, as_of: dt.date, k: int = config.TOP_SUBURBS) -> DataFrame:
    """The ``k`` busiest suburbs under a filter, grouped by name alone."""
    return top_suburb_counts(apply_filter(suburbs, filters, as_of), k)


def top_suburb_type_stats(cells: DataFrame, k: int = config.TOP_SUBURBS, group: Iterable[str] = ()) -> DataFrame:
    """Per suburb and type: count and median of cell medians, for the ``k`` busiest suburbs.

    Suburbs rank by their count over all types (ties by name, NULL last); a
    NULL suburb can take a place and is then dropped, leaving fewer rows.
    One pass over the cells, no self-join: the suburb total is a window
    over the per-type rows, and without a group the ranking keeps only the
    first 2k rows in (total, name) order, which hold every row of the k
    busiest suburbs because a suburb has at most two types.
    """
    group = list(group)
    by_type = cells.groupBy(*group, "suburb", "property_type").agg(
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        median_of("median_price").alias("median_price"),
    )
    with_total = by_type.withColumn("_total", F.sum("sales_count").over(Window.partitionBy(*group, "suburb")))
    order = [F.col("_total").desc(), F.col("suburb").asc_nulls_last()]
    if group:
        ranked = with_total.withColumn("_rank", F.dense_rank().over(Window.partitionBy(*group).orderBy(*order)))
    else:
        head = with_total.orderBy(*order, F.col("property_type").asc()).limit(len(config.PROPERTY_TYPES) * k)
        ranked = head.withColumn("_rank", F.dense_rank().over(Window.orderBy(*order)))
    return ranked.where((F.col("_rank") <= k) & F.col("suburb").isNotNull()).select(
        *group, "suburb", "property_type", "sales_count", "median_price"
    )


def suburb_stats(suburbs: DataFrame, filters: FilterSet, as_of: dt.date, k: int = config.TOP_SUBURBS) -> DataFrame:
    """Count and median of cell medians per type for the top suburbs of a filter."""
    return top_suburb_type_stats(apply_filter(suburbs, filters, as_of), k)


def series(stats: DataFrame, group: Iterable[str] = (), cap: float = config.PRICE_CAP) -> DataFrame:
    """Both types per suburb, zero-filled, ranked by volume, medians capped.

    The types are pivoted into columns and stacked back, so a missing type
    becomes a zero row without joining ``stats`` to itself.
    """
    group = list(group)
    types = list(config.PROPERTY_TYPES)
    wide = stats.groupBy(*group, "suburb").pivot("property_type", types).agg(
        F.first("sales_count").alias("n"), F.first("median_price").alias("m")
    )
    stacked = wide.select(
        *group,
        "suburb",
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("property_type"), F.col(f"{t}_n").alias("sales_count"),
                     F.col(f"{t}_m").alias("median_price"))
            for t in types
        ])).alias("_t"),
    )
    filled = stacked.select(
        *group,
        "suburb",
        F.col("_t.property_type").alias("property_type"),
        F.coalesce(F.col("_t.sales_count"), F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce(F.col("_t.median_price"), F.lit(0.0)).cast("double").alias("median_price"),
    )
    total = F.sum("sales_count").over(Window.partitionBy(*group, "suburb"))
    ranked = filled.withColumn("_total", total)
    order = Window.partitionBy(*group).orderBy(F.col("_total").desc(), F.col("suburb").asc())
    return ranked.withColumn("suburb_rank", F.dense_rank().over(order).cast("int")).select(
        *group,
        "suburb_rank",
        "suburb",
        "property_type",
        "sales_count",
        "median_price",
        F.least(F.col("median_price"), F.lit(float(cap))).alias("capped_price"),
        (F.col("median_price") > F.lit(float(cap))).alias("is_capped"),
    )


def rank_suburbs(stats: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """Suburbs of per-type stats ordered by their count over both types (ties by name)."""
    group = list(group)
    totals = stats.groupBy(*group, "suburb").agg(F.sum("sales_count").cast("bigint").alias("sales_count"))
    order = Window.partitionBy(*group).orderBy(F.col("sales_count").desc(), F.col("suburb").asc_nulls_last())
    return totals.select(*group, F.row_number().over(order).cast("int").alias("suburb_rank"), "suburb", "sales_count")


def cap_prices(series_rows: DataFrame, cap: float = config.PRICE_CAP) -> DataFrame:
    """Median, the median capped at ``cap``, and whether it was strictly above the cap."""
    return series_rows.select(
        "suburb", "property_type", "median_price",
        F.least(F.col("median_price"), F.lit(float(cap))).alias("capped_price"),
        (F.col("median_price") > F.lit(float(cap))).alias("is_capped"),
    )


def quarter_labels(trend_rows: DataFrame) -> DataFrame:
    """The distinct (year, quarter, label) of trend rows, in time order."""
    return trend_rows.select("contract_year", "contract_quarter", "label").distinct().orderBy(
        "contract_year", "contract_quarter"
    )


def suburb_series(suburbs: DataFrame, filters: FilterSet, as_of: dt.date) -> DataFrame:
    """Chart series of the top suburbs of a filter."""
    return series(suburb_stats(suburbs, filters, as_of))


def money_text(value: Column) -> Column:
    """'$' and whole dollars with separators (half to even); N/A for NULL or zero."""
    shown = F.concat(F.lit("$"), F.format_number(value, 0))
    return F.when(value.isNull() | (value == 0), F.lit("N/A")).otherwise(shown)


def headline_text(figures: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Display strings for the three headline figures."""
    keep = list(keep)
    return figures.select(
        *keep,
        F.coalesce(F.format_number(F.col("total_sales"), 0), F.lit("0")).alias("total_sales_text"),
        money_text(F.col("average_price")).alias("average_price_text"),
        money_text(F.col("median_price")).alias("median_price_text"),
    )


def format_headline(stats: DataFrame, filters: FilterSet, as_of: dt.date) -> DataFrame:
    return headline_text(sales_stats(stats, filters, as_of))


def approx_top_suburbs(
    suburbs: DataFrame, filters: FilterSet, as_of: dt.date, k: int = config.TOP_SUBURBS
) -> DataFrame:
    """The busiest suburbs under a filter.

    Counts come from the roll-up, whose counts are exact, so every reported
    count has zero error and the top-k set is exact; the query accepts the
    approximate roll-up as input as well.
    """
    return top_suburbs(suburbs, filters, as_of, k)
