"""Dashboard figures for every recorded request at once.

Each request's selections are resolved into explicit lists (empty means the
defaults). Requests with equal resolved lists share one *filter*, so the
many identical default-view requests are computed once and joined back at
the end.

A filter selects the roll-up cells whose year, postcode and type are in its
lists. Rather than expanding every filter into all its (year, postcode,
type) combinations, which for the default 1,001 postcodes is large, the
filter is expanded into (year, type) pairs and joined to the cells on those
two keys; the postcode test is then either a precomputed "postcode is in the
default range" flag on the cell (default postcodes) or an equi-join on the
expanded explicit postcode list. The join output is exactly the selected
(filter, cell) pairs, which the per-filter medians need anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow import config
from deedflow.operators import dashboard

FILTER_COLUMNS = ("years", "postcodes", "property_types")


def _default_years(as_of: dt.date) -> Column:
    return F.sequence(F.lit(config.FIRST_SALE_YEAR), F.lit(as_of.year))


def _default_postcodes() -> Column:
    low, high = config.POSTCODE_RANGE
    return F.transform(F.sequence(F.lit(low), F.lit(high)), lambda code: code.cast("string"))


def _default_types() -> Column:
    return F.array(*[F.lit(t) for t in config.PROPERTY_TYPES])


def _resolved(values: Column, default: Column) -> Column:
    empty = values.isNull() | (F.size(values) == 0)
    return F.when(empty, default).otherwise(F.array_sort(F.array_distinct(values)))


def apply_filters(filter_sets: DataFrame, as_of: dt.date) -> DataFrame:
    """Each request's resolved year, postcode and type lists."""
    return filter_sets.select(
        "request_id",
        _resolved(F.col("years"), _default_years(as_of)).alias("years"),
        _resolved(F.col("postcodes"), _default_postcodes()).alias("postcodes"),
        _resolved(F.col("property_types"), _default_types()).alias("property_types"),
    )


def request_filters(filter_sets: DataFrame, as_of: dt.date) -> DataFrame:
    """request_id with a filter_id shared by requests with equal resolved lists.

    ``default_postcodes`` marks filters whose postcode list is the default.
    """
    resolved = apply_filters(filter_sets, as_of)
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in FILTER_COLUMNS])), 256)
    default_pc = F.col("postcodes") == _default_postcodes()
    return resolved.select(
        "request_id", digest.alias("filter_id"), *FILTER_COLUMNS, default_pc.alias("default_postcodes")
    )


def distinct_filters(requests: DataFrame) -> DataFrame:
    return requests.drop("request_id").dropDuplicates(["filter_id"])


def selected_cells(filters: DataFrame, cells: DataFrame, salts: int = config.SELECTION_SALTS) -> DataFrame:
    """(filter_id, cell columns) for every cell each filter selects.

    With default postcodes the join key is only (year, type), which has few
    values, so each key's cells are spread over ``salts`` buckets by a hash
    of the whole cell key and the filter side is copied once per bucket.
    """
    low, high = config.POSTCODE_RANGE
    in_range = F.col("post_code").isin([str(code) for code in range(low, high + 1)])
    cell_key = [F.col(c) for c in cells.columns if c not in ("sales_count", "price_sum", "median_price")]
    salt = F.pmod(F.xxhash64(*cell_key), F.lit(salts)).cast("int")
    flagged = cells.withColumn("_default_pc", in_range).withColumn("_salt", salt)
    pairs = filters.select(
        "filter_id",
        "default_postcodes",
        "postcodes",
        F.explode("years").alias("contract_year"),
        "property_types",
    ).select(
        "filter_id", "default_postcodes", "postcodes", "contract_year",
        F.explode("property_types").alias("property_type"),
    )
    by_default = (
        pairs.where(F.col("default_postcodes"))
        .select("filter_id", "contract_year", "property_type",
                F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
        .join(flagged.where(F.col("_default_pc")), ["contract_year", "property_type", "_salt"])
    )
    by_list = (
        pairs.where(~F.col("default_postcodes"))
        .select("filter_id", "contract_year", "property_type", F.explode("postcodes").alias("post_code"))
        .join(flagged, ["contract_year", "property_type", "post_code"])
    )
    columns = ["filter_id", *cells.columns]
    return by_default.select(*columns).unionByName(by_list.select(*columns))


REQUESTS_PER_TASK = 10_000


def _per_request(requests: DataFrame, per_filter: DataFrame, requests_per_task: int = REQUESTS_PER_TASK) -> DataFrame:
    """Tag each filter's result rows with every request that shares the filter.

    One filter may be shared by a large share of all requests (the default
    view). Its requests are spread over ceil(requests / requests_per_task)
    salts and only that filter's result rows are copied once per salt, so no
    single task produces all of its output; filters with few requests keep
    one salt and are not copied.
    """
    keyed = requests.select("request_id", "filter_id")
    salts = keyed.groupBy("filter_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(requests_per_task))).cast("int").alias("_salts")
    )
    salted_requests = keyed.join(salts, "filter_id").withColumn(
        "_salt", F.pmod(F.xxhash64("request_id"), F.col("_salts")).cast("int")
    )
    salted_results = per_filter.join(salts, "filter_id").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_requests.drop("_salts")
        .join(salted_results.drop("_salts"), ["filter_id", "_salt"])
        .drop("filter_id", "_salt")
    )


def filter_set_cell_counts(filter_sets: DataFrame, stats: DataFrame, quarterly: DataFrame, suburbs: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Per request: selected cells of each roll-up and the selected sales."""
    requests = request_filters(filter_sets, as_of)
    filters = distinct_filters(requests)

    def counted(cells: DataFrame, name: str, with_sales: bool) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(name)]
        if with_sales:
            aggs.append(F.sum("sales_count").alias("selected_sales"))
        return selected_cells(filters, cells).groupBy("filter_id").agg(*aggs)

    per_filter = (
        filters.select("filter_id")
        .join(counted(stats, "stats_cells", True), "filter_id", "left")
        .join(counted(quarterly, "quarterly_cells", False), "filter_id", "left")
        .join(counted(suburbs, "suburb_cells", False), "filter_id", "left")
    )
    return _per_request(requests, per_filter).select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("stats_cells", "quarterly_cells", "suburb_cells", "selected_sales")],
    )


def filter_set_headlines(filter_sets: DataFrame, stats: DataFrame, as_of: dt.date) -> DataFrame:
    """Per request: the three headline figures and their display text."""
    requests = request_filters(filter_sets, as_of)
    filters = distinct_filters(requests)
    figures = selected_cells(filters, stats).groupBy("filter_id").agg(
        F.sum("sales_count").cast("bigint").alias("total_sales"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("sales_count").cast("double")).alias("average_price"),
        dashboard.median_of("median_price").alias("median_price"),
    )
    per_filter = filters.select("filter_id").join(figures, "filter_id", "left")
    with_text = dashboard.headline_text(per_filter, keep=["filter_id", "total_sales", "average_price", "median_price"])
    return _per_request(requests, with_text)


def filter_set_trends(filter_sets: DataFrame, quarterly: DataFrame, as_of: dt.date) -> DataFrame:
    """Per request: its quarterly volume and median-price trend rows."""
    requests = request_filters(filter_sets, as_of)
    filters = distinct_filters(requests)
    per_filter = dashboard.trends(selected_cells(filters, quarterly), group=["filter_id"])
    return _per_request(requests, per_filter)


def _filter_suburb_stats(requests: DataFrame, suburbs: DataFrame, k: int) -> DataFrame:
    filters = distinct_filters(requests)
    return dashboard.top_suburb_type_stats(selected_cells(filters, suburbs), k, group=["filter_id"])


def filter_set_top_suburbs(filter_sets: DataFrame, suburbs: DataFrame, as_of: dt.date,
                           k: int = config.TOP_SUBURBS) -> DataFrame:
    """Per request: count and median of cell medians per type for its top suburbs."""
    requests = request_filters(filter_sets, as_of)
    return _per_request(requests, _filter_suburb_stats(requests, suburbs, k))


def filter_set_suburb_series(filter_sets: DataFrame, suburbs: DataFrame, as_of: dt.date,
                             k: int = config.TOP_SUBURBS) -> DataFrame:
    """Per request: the zero-filled, ranked and capped suburb series."""
    requests = request_filters(filter_sets, as_of)
    per_filter = dashboard.series(_filter_suburb_stats(requests, suburbs, k), group=["filter_id"])
    return _per_request(requests, per_filter)
