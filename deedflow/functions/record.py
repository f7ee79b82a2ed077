"""Column expressions that turn one raw sale line into typed fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow import config

# A number: optional spaces, optional sign, digits with at most one decimal
# point and at least one digit, optional spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# An integer: optional spaces, optional sign, digits, optional spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Date shapes accepted per layout before the calendar check.
CURRENT_DATE_TEXT = r"^[0-9]{8}\z"
ARCHIVED_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def timestamp_literal(value) -> Column:
    """A naive (wall-clock) timestamp literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def separator_count(line: Column) -> Column:
    """Number of ';' characters in the line (pieces of the split, less one)."""
    return (F.size(split_fields(line)) - F.lit(1)).cast("int")


def split_fields(line: Column) -> Column:
    """The line split at every ';', empty pieces kept."""
    return F.split(line, ";", -1)


def is_current_layout(separators: Column, threshold: int = config.CURRENT_LAYOUT_MIN_SEPARATORS) -> Column:
    return separators >= F.lit(threshold)


def layout_name(separators: Column, threshold: int = config.CURRENT_LAYOUT_MIN_SEPARATORS) -> Column:
    return (
        F.when(is_current_layout(separators, threshold), F.lit(config.CURRENT_LAYOUT))
        .otherwise(F.lit(config.ARCHIVED_LAYOUT))
    )


def mapped_field_sql(
    name: str,
    pieces: str,
    current: str,
    positions: dict[str, tuple[int | None, int | None]] = config.FIELD_POSITIONS,
) -> str:
    """SQL for the text of field ``name``: one look-up whose position depends on the layout.

    ``pieces`` and ``current`` are SQL for the split line and the current-
    layout test. A position past the end gives NULL, and so does an empty
    piece, except for fields that keep ''. Reading the split array
    unconditionally lets Spark evaluate it once per row.
    """
    cur_pos, arch_pos = positions[name]
    as_sql = lambda pos: "CAST(NULL AS INT)" if pos is None else str(pos)
    piece = f"try_element_at({pieces}, CASE WHEN {current} THEN {as_sql(cur_pos)} ELSE {as_sql(arch_pos)} END)"
    return piece if name in config.KEEP_EMPTY_FIELDS else f"nullif({piece}, '')"


def mapped_field(fields_sql: str, current_sql: str, name: str) -> Column:
    """The text of field ``name`` for either layout, as a column."""
    return F.expr(mapped_field_sql(name, fields_sql, current_sql))


def decimal_or_null(text: Column, precision: int, scale: int) -> Column:
    """``text`` as decimal(precision, scale) when it is a valid number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def integer_or_null(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def bad_number(text: Column, value: Column) -> Column:
    """True when ``text`` is present but did not give a number."""
    return text.isNotNull() & value.isNull()


def current_date_value(text: Column, pattern: str = config.CURRENT_DATE_PATTERN) -> Column:
    return F.when(text.rlike(CURRENT_DATE_TEXT), F.try_to_date(text, pattern))


def archived_date_value(text: Column, pattern: str = config.ARCHIVED_DATE_PATTERN) -> Column:
    return F.when(text.rlike(ARCHIVED_DATE_TEXT), F.try_to_date(text, pattern))


def full_address(
    unit_number: Column,
    house_number: Column,
    street_name: Column,
    suburb: Column,
    post_code: Column,
    state: str = config.STATE_LABEL,
) -> Column:
    """One-line postal address; parts missing their anchor are left out."""
    unit_part = F.when(unit_number.isNotNull(), F.concat(F.lit("Unit "), unit_number))
    street_part = F.when(
        house_number.isNotNull() & street_name.isNotNull(), F.concat(house_number, F.lit(" "), street_name)
    ).when(street_name.isNotNull(), street_name)
    place_part = F.when(
        suburb.isNotNull() & post_code.isNotNull(), F.concat(suburb, F.lit(f" {state} "), post_code)
    ).when(suburb.isNotNull(), suburb)
    return F.trim(F.concat_ws(", ", unit_part, street_part, place_part), F.lit(" "))


def property_type(unit_number: Column, strata_lot_number: Column) -> Column:
    """'Unit' when the sale names a unit or a strata lot, else 'House'."""
    unit, house = config.PROPERTY_TYPES[1], config.PROPERTY_TYPES[0]
    return F.when(unit_number.isNotNull() | strata_lot_number.isNotNull(), F.lit(unit)).otherwise(F.lit(house))


def area_display(area_text: Column, area_type: Column) -> Column:
    """Area source text, a space, then its unit; NULL parts show as ''."""
    return F.concat(F.coalesce(area_text, F.lit("")), F.lit(" "), F.coalesce(area_type, F.lit("")))


def dash_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit("-"))
