"""The latest settled sales, for the home page listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow import config
from deedflow.functions import record
from deedflow.operators.normalize import as_date

RECENT_COLUMNS = (
    "rank", "settlement_date", "contract_date", "full_address", "suburb", "post_code", "property_type",
    "purchase_price", "percent_interest_of_sale", "area", "primary_purpose", "zone_code",
)

DISPLAY_NAMES = {
    "settlement_date": "Settlement Date",
    "contract_date": "Contract Date",
    "full_address": "Address",
    "suburb": "Suburb",
    "post_code": "Postcode",
    "property_type": "Type",
    "purchase_price": "Price",
    "percent_interest_of_sale": "% Interest Sold",
    "area": "Area",
    "primary_purpose": "Primary Purpose",
    "zone_code": "Zone",
}


def recency_order() -> list:
    return [
        F.col("settlement_date").desc_nulls_last(),
        F.col("contract_date").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("row_number").asc_nulls_last(),
        F.col("full_address").asc_nulls_last(),
    ]


def recent_sales(sales: DataFrame, as_of: dt.date | str, limit: int = config.RECENT_SALES) -> DataFrame:
    """The ``limit`` latest sales settled on or before ``as_of``, ranked from 1.

    ``sales`` must carry area_text, the area's source text. The top-k runs as
    a per-task top-k followed by one small merge, never a full sort.
    """
    settled = sales.where(F.col("settlement_date") <= as_date(as_of))
    top = settled.orderBy(*recency_order()).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*recency_order())).cast("int").alias("rank"),
        "settlement_date",
        "contract_date",
        "full_address",
        "suburb",
        "post_code",
        "property_type",
        "purchase_price",
        "percent_interest_of_sale",
        record.area_display(F.col("area_text"), F.col("area_type")).alias("area"),
        record.dash_if_null(F.col("primary_purpose")).alias("primary_purpose"),
        record.dash_if_null(F.col("zone_code")).alias("zone_code"),
        "source_file",
        "row_number",
        "price_text",
    )


def recent_sales_listing(recent: DataFrame) -> DataFrame:
    """The listing with display names and the price shown as '$' + its source text."""
    price = F.concat(F.lit("$"), F.coalesce(F.col("price_text"), F.lit("")))
    columns = [F.col(c).alias(DISPLAY_NAMES[c]) for c in RECENT_COLUMNS[1:] if c != "purchase_price"]
    return recent.orderBy("rank").select(
        *columns[:6], price.alias(DISPLAY_NAMES["purchase_price"]), *columns[6:]
    )
