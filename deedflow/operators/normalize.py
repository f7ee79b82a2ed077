"""From raw lines to the typed sales table.

The steps are plain DataFrame transforms, each usable on its own:

    dedupe_raw -> detect_layout -> map_fields -> cast_measures, parse_dates,
    full_address, property_type -> classify_lines -> sales / quarantine

``classify_lines`` gives every distinct line exactly one status: ``sale``,
``quarantine`` (a price, area, percent or date that cannot be read) or
``held_back`` (no contract date, or one after ``as_of``). The sales table,
the quarantine and the per-file quality report are all filters of it.

The only shuffle is the de-duplication; it hashes on the whole line, so a
busy source file still spreads over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow import config
from deedflow.functions import record

LINE_KEY = ("row_number", "source_file", "raw_line")

TEXT_FIELDS = tuple(config.FIELD_POSITIONS)

SALES_COLUMNS = (
    "row_number", "source_file", "file_format",
    "district_code", "property_id", "sale_counter",
    "property_name", "unit_number", "house_number", "street_name",
    "suburb", "post_code", "full_address",
    "contract_date", "contract_year", "settlement_date", "settlement_year",
    "purchase_price", "land_description", "area",
    "area_type", "dimensions",
    "zone_code", "nature_of_property", "primary_purpose",
    "strata_lot_number", "property_type",
    "sale_code", "percent_interest_of_sale", "dealing_number",
)

SALES_SCHEMA = (
    "row_number int, source_file string, file_format string, district_code string, property_id string, "
    "sale_counter string, property_name string, unit_number string, house_number string, street_name string, "
    "suburb string, post_code string, full_address string, contract_date date, contract_year int, "
    "settlement_date date, settlement_year int, purchase_price decimal(18,2), land_description string, "
    "area decimal(18,4), area_type string, dimensions string, zone_code string, nature_of_property string, "
    "primary_purpose string, strata_lot_number string, property_type string, sale_code string, "
    "percent_interest_of_sale int, dealing_number string"
)

SALE, QUARANTINE, HELD_BACK = "sale", "quarantine", "held_back"
QUARANTINE_STAGE = "normalize"


def as_date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def dedupe_raw(raw: DataFrame) -> DataFrame:
    """One row per distinct (row_number, source_file, raw_line); load time ignored."""
    return raw.select(*LINE_KEY).distinct()


def detect_layout(lines: DataFrame) -> DataFrame:
    """Add separators, fields and file_format to distinct lines."""
    separators = record.separator_count(F.col("raw_line"))
    return lines.withColumn("separators", separators).withColumns({
        "fields": F.col("separators") + F.lit(1),
        "file_format": record.layout_name(F.col("separators")),
    })


def map_fields(lines: DataFrame) -> DataFrame:
    """Named text fields per layout; empty pieces NULL except district_code.

    The layout and every field read the same split of the line. It is a
    column of its own, as Spark would repeat it in each step that reads it.
    """
    pieces = lines.withColumn("_pieces", record.split_fields(F.col("raw_line")))
    separators = (F.size("_pieces") - F.lit(1)).cast("int")
    layout = F.col("file_format") if "file_format" in lines.columns else record.layout_name(separators)
    with_layout = pieces.select(*LINE_KEY, "_pieces", layout.alias("file_format"))
    current = f"file_format = '{config.CURRENT_LAYOUT}'"
    return with_layout.select(
        *LINE_KEY,
        "file_format",
        *[record.mapped_field("_pieces", current, name).alias(name) for name in TEXT_FIELDS],
    )


def cast_measures(mapped: DataFrame) -> DataFrame:
    """Price, area and percent as numbers, with a flag per unreadable text."""
    current = F.col("file_format") == F.lit(config.CURRENT_LAYOUT)
    percent_value = record.integer_or_null(F.col("percent_text"))
    values = mapped.withColumns({
        "purchase_price": record.decimal_or_null(F.col("price_text"), 18, 2),
        "area": record.decimal_or_null(F.col("area_text"), 18, 4),
        "_percent_value": percent_value,
    })
    flagged = values.withColumns({
        "percent_interest_of_sale": F.when(
            current,
            F.when(F.col("percent_text").isNull(), F.lit(config.FULL_INTEREST_PERCENT)).otherwise(
                F.col("_percent_value")
            ),
        ).cast("int"),
        "price_error": record.bad_number(F.col("price_text"), F.col("purchase_price")),
        "area_error": record.bad_number(F.col("area_text"), F.col("area")),
        "percent_error": current & record.bad_number(F.col("percent_text"), F.col("_percent_value")),
    })
    return flagged.withColumn(
        "cast_error", F.col("price_error") | F.col("area_error") | F.col("percent_error")
    ).drop("_percent_value")


def parse_dates(mapped: DataFrame) -> DataFrame:
    """Contract and settlement dates by layout, their years, the quarter and error flags."""
    current = F.col("file_format") == F.lit(config.CURRENT_LAYOUT)
    contract = F.when(current, record.current_date_value(F.col("contract_date_text"))).otherwise(
        record.archived_date_value(F.col("contract_date_text"))
    )
    settlement = F.when(current, record.current_date_value(F.col("settlement_date_text")))
    dated = mapped.withColumns({"contract_date": contract, "settlement_date": settlement})
    derived = dated.withColumns({
        "contract_year": F.year("contract_date").cast("int"),
        "settlement_year": F.year("settlement_date").cast("int"),
        "contract_quarter": F.quarter("contract_date").cast("int"),
        "contract_date_error": record.bad_number(F.col("contract_date_text"), F.col("contract_date")),
        "settlement_date_error": current & record.bad_number(
            F.col("settlement_date_text"), F.col("settlement_date")
        ),
    })
    return derived.withColumn("date_error", F.col("contract_date_error") | F.col("settlement_date_error"))


def with_full_address(mapped: DataFrame) -> DataFrame:
    return mapped.withColumn(
        "full_address",
        record.full_address(
            F.col("unit_number"), F.col("house_number"), F.col("street_name"), F.col("suburb"), F.col("post_code")
        ),
    )


def with_property_type(mapped: DataFrame) -> DataFrame:
    return mapped.withColumn("property_type", record.property_type(F.col("unit_number"), F.col("strata_lot_number")))


def with_address_and_type(mapped: DataFrame) -> DataFrame:
    return mapped.withColumns({
        "full_address": record.full_address(
            F.col("unit_number"), F.col("house_number"), F.col("street_name"), F.col("suburb"), F.col("post_code")
        ),
        "property_type": record.property_type(F.col("unit_number"), F.col("strata_lot_number")),
    })


def error_text() -> Column:
    """Names of the failing fields, e.g. 'unreadable price, contract date'."""
    names = F.concat_ws(
        ", ",
        F.when(F.col("price_error"), F.lit("price")),
        F.when(F.col("area_error"), F.lit("area")),
        F.when(F.col("percent_error"), F.lit("percent")),
        F.when(F.col("contract_date_error"), F.lit("contract date")),
        F.when(F.col("settlement_date_error"), F.lit("settlement date")),
    )
    return F.concat(F.lit("unreadable "), names)


def classify_lines(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every distinct line with all derived columns, a status and an error text."""
    return classify_distinct(dedupe_raw(raw), as_of)


def classify_distinct(lines: DataFrame, as_of: dt.date | str) -> DataFrame:
    """As classify_lines, for lines already de-duplicated (e.g. by a stream's state)."""
    lines = map_fields(lines.select(*LINE_KEY))
    typed = with_address_and_type(parse_dates(cast_measures(lines)))
    bad = F.col("cast_error") | F.col("date_error")
    status = (
        F.when(bad, F.lit(QUARANTINE))
        .when(F.col("contract_date") <= as_date(as_of), F.lit(SALE))
        .otherwise(F.lit(HELD_BACK))
    )
    return typed.withColumns({"status": status, "error": F.when(bad, error_text())})


def sales_from_classified(classified: DataFrame, with_source_text: bool = False) -> DataFrame:
    extra = ("area_text", "price_text") if with_source_text else ()
    return classified.where(F.col("status") == F.lit(SALE)).select(*SALES_COLUMNS, *extra)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == F.lit(QUARANTINE)).select(
        F.lit(QUARANTINE_STAGE).alias("stage"), "row_number", "source_file", "raw_line", "error"
    )


def drop_future_contracts(parsed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Keep lines whose contract date is on or before ``as_of``; NULL dates drop."""
    return parsed.where(F.col("contract_date") <= as_date(as_of))


def normalize_sales(raw: DataFrame, as_of: dt.date | str, with_source_text: bool = False) -> DataFrame:
    """The 30-column sales table at ``as_of``; with_source_text adds area_text and price_text."""
    return sales_from_classified(classify_lines(raw, as_of), with_source_text)


def quarantine_bad_lines(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Distinct lines with an unreadable price, area, percent or date."""
    return quarantine_from_classified(classify_lines(raw, as_of))


def display_fields(sales: DataFrame) -> DataFrame:
    """Area with its unit, and purpose and zone with '-' when missing, per sale.

    ``sales`` must carry area_text, the area's source text.
    """
    return sales.select(
        "source_file",
        "row_number",
        record.area_display(F.col("area_text"), F.col("area_type")).alias("area_display"),
        record.dash_if_null(F.col("primary_purpose")).alias("purpose_display"),
        record.dash_if_null(F.col("zone_code")).alias("zone_display"),
    )
